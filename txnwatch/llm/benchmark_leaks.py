"""Training documents that hold passages of a benchmark, copied or edited.

The rare word n-grams of the test items are seeds.  A document passage in which
seeds occur is joined to the items they come from, and a Smith-Waterman
alignment of the words tells how much of the item the passage repeats.

Words are lower-cased runs of letters, digits and non-ASCII characters, so
punctuation and layout don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import saved
from txnwatch.llm.texts import SMALL_BLOCK_BYTES, blocks, word_hashes, words

SEED_WORDS = 3
# A word is common if more than this share of the items have it; an n-gram of
# common words only is no seed.
COMMON_SHARE = 0.1
MIN_SEEDS = 2
MIN_SHARE = 0.5
FILTER_BITS = 24

# ASCII characters but letters and digits separate words.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def seeds_of(word: np.ndarray, length: int = SEED_WORDS) -> np.ndarray:
    """The hash of the n-gram that begins at each word but the last few."""
    out = np.zeros(max(len(word) - length + 1, 0), np.uint64)
    for k in range(length):
        out = (out ^ word[k : k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def align(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best score of a local alignment of two word
    sequences, and where it begins and ends in `b`.  An equal word adds 1;
    another, missing or added word takes 1.  Works along anti-diagonals."""
    n, m = len(a), len(b)
    last, before = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    # Where in b the alignment that ends in a cell has begun.
    began, began_before = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best = (0, 0, 0)
    for d in range(2, n + m + 1):  # cells i + j = d, by i
        lo, hi = max(1, d - m), min(n, d - 1)
        i = np.arange(lo, hi + 1)
        j = d - i
        step = np.where(a[i - 1] == b[j - 1], 1, -1)
        cross, side, down = before[i - 1] + step, last[i - 1] - 1, last[i] - 1
        top = np.maximum(np.maximum(cross, 0), np.maximum(side, down))
        start = np.where(top == cross, np.where(before[i - 1] > 0, began_before[i - 1], j - 1), np.where(top == side, began[i - 1], began[i]))
        now, begin = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        now[i], begin[i] = top, start
        k = int(np.argmax(top))
        if top[k] > best[0]:
            best = (int(top[k]), int(start[k]), int(j[k]))
        before, last, began_before, began = last, now, began, begin
    return best


def item_words(items: DataFrame, key: str, text: str, seed_words: int, common_share: float) -> DataFrame:
    """item_id, words (hashes) and seeds of every item that has a word."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text", SMALL_BLOCK_BYTES)):
            found, first = words(block.column("text"), True, PUNCTUATION)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(word_hashes(found).view(np.int64)))], names=["item_id", "words"])

    each = saved(items.select(F.col(key).cast("string").alias("key"), F.lower(text).alias("text")).mapInArrow(of, "item_id string, words array<long>").where("size(words) > 0").distinct(), "benchmark")
    most = max(1, each.count() * common_share)
    frequent = each.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where(F.col("count") > most)
    # Fewer than an item's words divided by common_share.
    common = np.array([r["word"] for r in frequent.collect()], np.int64)

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = []
            for word in (np.array(x, np.int64) for x in batch.column("words").to_pylist()):
                rare = np.concatenate(([0], np.cumsum(~np.isin(word, common))))
                every = seeds_of(word.view(np.uint64), seed_words)
                kept = every[rare[seed_words:] > rare[: len(every)]] if len(every) else every
                seeds.append(np.unique(kept if len(kept) else every).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), batch.column("words"), pa.array(seeds, pa.list_(pa.int64()))], names=["item_id", "words", "seeds"])

    return saved(each.mapInArrow(seed, "item_id string, words array<long>, seeds array<long>"), "benchmark-seeds")


def passages(docs: DataFrame, items: DataFrame, key: str, text: str, seed_words: int, min_seeds: int) -> DataFrame:
    """The passages of documents that may repeat an item: doc_id, start (index
    of the first word), words and seeds.  Two filters of 2 MB, whatever the
    number of items, tell which n-grams can be seeds, and which can be those of
    an item with fewer than min_seeds."""
    bucket = F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int")
    seeds = items.select(F.explode("seeds").alias("seed"), (F.size("seeds") < min_seeds).alias("few")).groupBy(bucket.alias("b")).agg(F.max("few").alias("few")).toPandas()
    wanted, enough = np.zeros((2, 1 << FILTER_BITS), bool)
    wanted[seeds["b"].to_numpy(np.int64)] = True
    enough[seeds["b"].to_numpy(np.int64)] = seeds["few"].to_numpy(bool)
    wanted, enough = np.packbits(wanted), np.packbits(enough)
    longest = int(items.agg(F.max(F.size("words"))).first()[0] or 0)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(wanted).astype(bool)
        for block in (b for batch in batches for b in blocks(batch, "text", SMALL_BLOCK_BYTES)):
            found, first = words(block.column("text"), True, PUNCTUATION)
            word = word_hashes(found)
            seed = seeds_of(word, seed_words)
            at = np.flatnonzero(known[seed >> np.uint64(64 - FILTER_BITS)])
            doc = np.searchsorted(first, at, side="right") - 1
            inside = at + seed_words <= first[doc + 1]
            at, doc = at[inside], doc[inside]
            place = seed[at] >> np.uint64(64 - FILTER_BITS)
            alone = (enough[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8))) & 1
            if not len(at):
                continue
            # Seeds further apart than an item is long are in different passages.
            cuts = np.concatenate(([0], np.flatnonzero((np.diff(doc) > 0) | (np.diff(at) > longest)) + 1, [len(at)]))
            rows = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a >= min_seeds or alone[a:b].any():
                    start = max(at[a] - longest, first[doc[a]])
                    end = min(at[b - 1] + longest, first[doc[a] + 1])
                    rows.append((int(doc[a]), int(start - first[doc[a]]), word[start:end].view(np.int64), np.unique(seed[at[a:b]]).view(np.int64)))
            if rows:
                docs_, starts, parts, own = zip(*rows)
                yield pa.RecordBatch.from_arrays([block.column("key").take(pa.array(docs_)), pa.array(starts, pa.int64()), pa.array(parts, pa.list_(pa.int64())), pa.array(own, pa.list_(pa.int64()))], names=["doc_id", "start", "words", "seeds"])

    return docs.select(F.col(key).cast("long").alias("key"), F.lower(text).alias("text")).mapInArrow(of, "doc_id long, start long, words array<long>, seeds array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", seed_words: int = SEED_WORDS, min_seeds: int = MIN_SEEDS, min_share: float = MIN_SHARE, common_share: float = COMMON_SHARE) -> DataFrame:
    """Every test item that a document repeats, copied or edited.

    Returns doc_id, item_id, share (alignment score per word of the item, 1 for
    an exact copy; at least min_share), and the first and last repeated word's
    index in the document (start, end).  Null and empty texts repeat nothing.
    A document must have min_seeds of an item's seeds, or all if the item has
    fewer.  Items of fewer than seed_words words aren't searched for.  Repeated
    rows give one result."""
    items = item_words(benchmark, item_key, item_text, seed_words, common_share)
    found = saved(passages(docs, items, key, text, seed_words, min_seeds).withColumn("passage", F.xxhash64("doc_id", "start", "words")), "passages")
    seeds = items.select("item_id", F.least(F.size("seeds"), F.lit(min_seeds)).alias("least"), F.explode("seeds").alias("seed"))
    shared = found.select("passage", F.explode("seeds").alias("seed")).distinct().join(seeds, "seed")
    pairs = shared.groupBy("passage", "item_id").agg(F.count("*").alias("count"), F.min("least").alias("least")).where("count >= least").select("passage", "item_id")
    both = pairs.join(found.drop("seeds").distinct(), "passage").join(items.select("item_id", F.col("words").alias("item")).distinct(), "item_id")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aligned = [align(np.array(i), np.array(w)) for i, w in zip(batch.column("item").to_pylist(), batch.column("words").to_pylist())]
            points, begins, ends = np.array(aligned, np.int64).reshape(-1, 3).T
            starts = batch.column("start").to_numpy()
            lengths = np.array([len(x) for x in batch.column("item").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(points / lengths), pa.array(starts + begins), pa.array(starts + ends - 1)], names=["doc_id", "item_id", "share", "start", "end"])

    scored = both.select("doc_id", "item_id", "start", "words", "item").mapInArrow(score, "doc_id long, item_id string, share double, start long, end long")
    return scored.where(F.col("share") >= min_share).distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that repeat no test item."""
    leaked = find_leaks(docs, benchmark, key, text).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs[key].cast("long").eqNullSafe(F.col("_leaked")), "left_anti")
