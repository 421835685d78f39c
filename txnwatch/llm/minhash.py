"""Document fingerprints by MinHash over shingles of five words.

Every shingle is hashed, put through many universal hash permutations, and
the smallest value of each is kept.  The share of equal places in two
fingerprints estimates the shingle sets' Jaccard similarity.

Words are runs of characters between ASCII white space.  A text of fewer words
is one shingle; one without words, or null, has a fingerprint of its own.
Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import partitions, saved, with_slice
from txnwatch.llm.texts import SMALL_BLOCK_BYTES, blocks, word_hashes, words
from txnwatch.operators.components import components
from txnwatch.operators.membership import with_possible

SHINGLE_WORDS = 5
PERMUTATIONS = 128
# Two texts of similarity 0.8 share no whole band once in 20,000 times, those of
# 0.9 never in practice.
BANDS, BAND_ROWS = 25, 5
# Shingles that are permuted at once, so that they stay in the CPU's cache.
CHUNK = 1 << 15
# Shingles are counted by this many bits of their hash to tell rare ones.
RARITY_BITS = 20


def shingle_hashes(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles, and the index of each text's first."""
    found, first = words(texts)
    word = np.concatenate((word_hashes(found), np.zeros(length, np.uint64)))
    counts = np.diff(first)
    kept = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    begins = np.concatenate(([0], np.cumsum(kept)))
    at = np.repeat(first[:-1] - begins[:-1], kept) + np.arange(begins[-1])
    left = np.repeat(counts, kept)  # words of the text: a short one has no more
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, word[at + k], np.uint64(k))
        out ^= out >> np.uint64(31)
    return ((out * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32), begins


def permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of n permutations of the 32-bit integers."""
    random = np.random.default_rng(20)
    return random.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 1 << 32, n, np.uint32)


def signatures(texts: pa.Array, n: int = PERMUTATIONS) -> np.ndarray:
    """The smallest value of each permutation, a row per text."""
    shingles, begins = shingle_hashes(texts)
    factors, summands = permutations(n)
    out = np.full((n, len(texts)), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(begins))
    starts = begins[full]
    buffer = np.empty(CHUNK, np.uint32)
    for a in range(0, len(shingles), CHUNK):
        chunk = shingles[a : a + CHUNK]
        d, e = np.searchsorted(starts, a, side="right") - 1, np.searchsorted(starts, a + len(chunk))
        cuts, docs, mixed = np.maximum(starts[d:e] - a, 0), full[d:e], buffer[: len(chunk)]
        for k in range(n):
            np.multiply(chunk, factors[k], out=mixed)
            np.add(mixed, summands[k], out=mixed)
            out[k, docs] = np.minimum(out[k, docs], np.minimum.reduceat(mixed, cuts))
    return out.T


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints of one byte a place; of places
    that differ before shortening, one in 256 is equal by chance."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The columns slice, after, key and text, dealt so that a task sees every
    slice in ascending key order, followed by the first rows of the next slice
    (after = true; the last is followed by the first)."""
    rows = with_slice(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "key", 2 * partitions(docs.sparkSession))
    # One row per slice.
    heads = sorted((r["slice"], r["head"]) for r in rows.groupBy("slice").agg(F.min(F.struct("key"))["key"].alias("head")).collect())
    follows = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    repeated = F.broadcast(docs.sparkSession.createDataFrame(follows, "head long, previous int"))
    both = rows.join(repeated, F.col("key").eqNullSafe(F.col("head")), "left")
    places = F.array_compact(F.array(F.struct(F.col("slice"), F.lit(False).alias("after")), F.when(F.col("previous").isNotNull(), F.struct(F.col("previous").alias("slice"), F.lit(True).alias("after")))))
    dealt = both.select(F.explode(places).alias("place"), "key", "text").select("place.*", "key", "text")
    return dealt.repartition("slice").sortWithinPartitions("slice", "after", "key", "text")


def in_hex(found: DataFrame) -> DataFrame:
    """The binary columns as lower-case hexadecimal digits."""
    return found.withColumns({f.name: F.lower(F.hex(f.name)) for f in found.schema if f.dataType.typeName() == "binary"})


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text after an edit: its last
    quarter gives way to the beginning of the next document's text, as long or
    as much as there is.  Next is by ascending id (copies of an id: by text);
    the last one's is the first.  Fingerprints and the edited text's SHA-256 are binary."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for block in (b for batch in batches for b in blocks(batch, "text", SMALL_BLOCK_BYTES)):
            rows = pa.Table.from_batches([held, block] if held else [block]).combine_chunks().to_batches()[0]
            held = rows.slice(len(rows) - 1)
            here, following = rows.slice(0, len(rows) - 1), rows.slice(1)
            mine = pa.array(~here.column("after").to_numpy(zero_copy_only=False))
            here, following = here.filter(mine), following.filter(mine)
            if not len(here):
                continue
            texts, nexts = ([t or "" for t in x.column("text").to_pylist()] for x in (here, following))
            edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, nexts)]
            own, other, changed = (signatures(pa.array(x, pa.string())).astype(np.uint8) for x in (texts, nexts[-1:], edited))
            after = np.concatenate((own[1:], other))
            for i in np.flatnonzero(np.diff(here.column("slice").to_numpy())):  # where another slice begins, its row isn't the next document
                after[i] = signatures(pa.array(nexts[i : i + 1], pa.string())).astype(np.uint8)[0]
            yield pa.RecordBatch.from_arrays(
                [
                    here.column("key"), pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t.encode()).digest() for t in edited], pa.binary()),
                    pa.array([x.tobytes() for x in own], pa.binary()), pa.array([x.tobytes() for x in changed], pa.binary()), pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
    return with_next(docs, key, text).mapInArrow(compare, schema)


def band_keys(found: np.ndarray) -> np.ndarray:
    """A hash of each band of the signatures, a row per text."""
    rows = found[:, : BANDS * BAND_ROWS].reshape(len(found), BANDS, BAND_ROWS).astype(np.uint64)
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(found), 1))
    for k in range(BAND_ROWS):
        out = (out ^ rows[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def shingle_sets(texts: pa.Array) -> pa.ListArray:
    """The distinct shingle hashes of each text."""
    shingles, begins = shingle_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(begins))
    kept = np.unique(owner << np.uint64(32) | shingles)
    first = np.searchsorted(kept >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(kept.astype(np.uint32).view(np.int32)))


def texts_with(sets: DataFrame) -> np.ndarray:
    """How many texts have a shingle, for each value of the first RARITY_BITS
    bits of its hash.  The counts reach the driver as Arrow columns whatever the session's
    settings are; as rows they would take many times the memory."""
    bucket = F.shiftrightunsigned("shingle", 32 - RARITY_BITS)
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy(bucket.cast("int").alias("b")).count().toArrow()
    often = np.zeros(1 << RARITY_BITS, np.int32)
    often[counts["b"].to_numpy()] = counts["count"].to_numpy()
    return often


def rarest_shingles(sets: DataFrame, least: float) -> DataFrame:
    """hash, component, size, place and shingle of the shingles by which each
    text can be found: of two sets with a similarity of `least` or more, both have
    a common one among their first, whatever the order is.  Shingles that few texts
    have come first, so texts that share only common ones seldom meet.  The
    driver gets at most one count for each of 2^RARITY_BITS hash values."""
    often = texts_with(sets)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.list_value_length(batch.column("shingles")).to_numpy(zero_copy_only=False).astype(np.int64)
            shingle = batch.column("shingles").flatten().to_numpy()
            owner = np.repeat(np.arange(len(batch)), size)
            known = often[shingle.view(np.uint32) >> np.uint32(32 - RARITY_BITS)]
            order = np.lexsort((shingle, known, owner))
            place = np.arange(len(shingle)) - np.repeat(np.cumsum(size) - size, size) + 1
            first = np.floor(size * (1 - least) + 1e-6).astype(np.int64) + 1
            kept = (place <= first[owner]) & (known[order] > 1)
            text = owner[kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash").take(pa.array(text)), batch.column("component").take(pa.array(text)), pa.array(size[text].astype(np.int32)), pa.array(place[kept].astype(np.int32)), pa.array(shingle[order][kept])],
                names=["hash", "component", "size", "place", "shingle"],
            )

    return sets.select("hash", "component", "shingles").mapInArrow(of, "hash long, component long, size int, place int, shingle int")


def candidates_between(sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts of different components, among them all whose
    shingle sets have a similarity of `least` or more."""
    found = saved(rarest_shingles(sets, least), "minhash-rarest")
    # Most texts with a shingle are in one component: they look for no one, but are found by the others.
    sizes = found.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = found.join(main, "shingle")
    other = met.select("shingle", F.col("hash").alias("b"), F.col("component").alias("other"), F.col("size").alias("other_size"), F.col("place").alias("other_place"))
    # What the two can have in common from these places on must be enough.
    most = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = most >= least / (1 + least) * (F.col("size") + F.col("other_size")) - 1e-6
    pairs = met.where("component != main").join(other, "shingle").where((F.col("component") != F.col("other")) & enough)
    return pairs.select(F.least("hash", "b").alias("a"), F.greatest("hash", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `least`
    or more, or are joined by a chain of such.

    Returns doc_id and near_id, the smallest id of the group, for every row.
    Candidates share a whole band of their signatures, and every link is verified
    on the full shingle sets.  Of the different texts that share a band, each is
    first compared with the two of smallest and greatest hash, which joins most
    copies of one text.  Groups that met in a band without a link are then searched
    for links between them by their rarest shingles, which misses none and compares
    few texts that aren't similar.  Texts without words, null ones included, are
    alike.  Repeated rows stay; an empty table gives an empty one."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text", SMALL_BLOCK_BYTES)):
            keys = band_keys(signatures(block.column("text")))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("hash"), bands], names=["doc_id", "hash", "bands"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text", SMALL_BLOCK_BYTES)):
            yield pa.RecordBatch.from_arrays([block.column("hash"), shingle_sets(block.column("text"))], names=["hash", "shingles"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"), F.col(text).alias("text"))
    each = rows.mapInArrow(describe, "doc_id long, hash long, bands array<long>")
    texts = saved(each.groupBy("hash").agg(F.min("doc_id").alias("least"), F.first("bands").alias("bands")), "minhash-texts")
    every = texts.select("hash", F.explode("bands").alias("band"))
    # Most bands belong to one text; only the others are moved with their texts.
    repeated = every.groupBy("band").count().where("count > 1")
    bands = with_possible(every, F.col("band"), repeated.select(F.col("band").alias("hash"))).where("possible").drop("possible")
    ends = bands.groupBy("band").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.count("*").alias("n")).where("low < high")
    met = bands.join(ends, "band").select(F.col("hash").alias("a"), F.explode(F.array("low", "high")).alias("b"), (F.col("n") > 3).alias("more")).where("a != b")
    # more: the band has texts that aren't compared with one another.
    pairs = saved(met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("more").alias("more")), "minhash-pairs")

    # Of equal texts, only the row of the smallest id is split into shingles.  An
    # inner join, as Spark would move a semi-join to before the filter.
    linked = pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct()
    wanted = saved(texts.join(linked, "hash", "left_semi").select(F.col("hash").alias("_hash"), "least"), "minhash-wanted")
    chosen = with_possible(rows, F.col("hash"), wanted.select(F.col("_hash").alias("hash"))).where("possible").drop("possible").join(wanted, (F.col("hash") == F.col("_hash")) & F.col("key").eqNullSafe(F.col("least"))).select("key", "hash", "text")
    twice = rows.groupBy("key", "hash").count().where("count > 1").select(F.xxhash64("key", "hash").alias("hash"))
    marked = with_possible(chosen, F.xxhash64("key", "hash"), twice)
    once = marked.where("not possible").union(marked.where("possible").dropDuplicates(["hash"]))
    sets = saved(once.select("hash", "text").mapInArrow(split, "hash long, shingles array<int>"), "minhash-sets")

    def of_texts(wanted: DataFrame) -> DataFrame:
        """The sets of the texts in `wanted`, and few others."""
        return with_possible(sets, F.col("hash"), wanted).where("possible").drop("possible")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough."""
        needed = of_texts(pairs.select(F.explode(F.array("a", "b")).alias("hash")))
        both = pairs.join(needed.select(F.col("hash").alias("a"), F.col("shingles").alias("x")), "a").join(needed.select(F.col("hash").alias("b"), F.col("shingles").alias("y")), "b")
        common = F.size(F.array_intersect("x", "y"))
        every = F.size("x") + F.size("y") - common
        return saved(both.where(common >= least * every - 1e-9).select("a", "b"), "minhash-links")

    def named(groups: DataFrame, hash_: str, component: str) -> DataFrame:
        return groups.select(F.col("node").alias(hash_), F.col("component").alias(component))

    links = verified(pairs)
    groups = components(links)
    # All texts of a band with several groups are in groups that met another one there.
    placed = pairs.where("more").join(named(groups, "a", "_a"), "a", "left").join(named(groups, "b", "_b"), "b", "left")
    apart = placed.select(F.coalesce("_a", "a").alias("_a"), F.coalesce("_b", "b").alias("_b")).where("_a != _b")
    open_ = apart.select(F.explode(F.array("_a", "_b")).alias("component")).distinct()
    # A text without a link is a group of its own.
    members = saved(named(groups, "hash", "component").union(open_.select(F.col("component").alias("hash"), "component")).distinct().join(open_, "component", "left_semi"), "minhash-open")
    searched = saved(of_texts(members.select("hash")).join(members, "hash"), "minhash-searched")
    if not searched.isEmpty():
        more = saved(candidates_between(searched, least).join(pairs, ["a", "b"], "left_anti"), "minhash-pairs")
        groups = components(links.union(verified(more)))
    known = texts.select("hash", "least").join(named(groups, "hash", "component"), "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    first = known.join(known.groupBy("component").agg(F.min("least").alias("near_id")), "component").select("hash", "near_id")
    return rows.select(F.col("key").alias("doc_id"), "hash").join(first, "hash").select("doc_id", "near_id")
