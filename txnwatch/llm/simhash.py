"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; each is 1 if it is set in more than half of the
hashes of the text's shingles.  Documents whose fingerprints differ in few
bits are linked, and links reach on to whole components.

The search embeds fingerprints as counts: a half of a fingerprint is cut into
segments, and each segment gives its number of ones.  The Manhattan distance of
two such vectors is never more than the number of differing bits.  Of two
fingerprints with at most 3 differing bits, one half has at most 1, so its
vectors are equal or one step apart: neighbours in a grid.  Rows that meet in a
grid cell are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import saved
from txnwatch.llm.texts import SMALL_BLOCK_BYTES, blocks, utf8, words
from txnwatch.operators.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints of one grid cell that a task compares at once.
CELL_ROWS = 4096


def text_fingerprints(texts: pa.Array, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of every text, as unsigned 64-bit integers.

    Texts are lower-cased (A-Z), split at ASCII white space and cut into
    shingles of `length` words joined by one space, repeats included.  Fewer
    words are one shingle; no words, or null, give zero."""
    found, first = words(texts, lower=True)
    data, ends = utf8(found)
    n = len(found)
    # The words again, each followed by a space.
    line = np.insert(data, ends[1:], 32).tobytes()
    starts, stops = ends[:-1] + np.arange(n), ends[1:] + np.arange(n)
    counts = np.diff(first)
    kept = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    begins = np.concatenate(([0], np.cumsum(kept)))
    at = np.repeat(first[:-1] - begins[:-1], kept) + np.arange(begins[-1])
    last = np.minimum(at + length, np.repeat(first[1:], kept)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[at].tolist(), stops[last].tolist())], "<u8")
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(kept)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones = np.add.reduceat(bits, begins[full], axis=0, dtype=np.int32)
        most = np.packbits(ones * 2 > kept[full][:, None], axis=1, bitorder="little")
        out[full] = most.view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, hash (of the text) and fingerprint (its 64 bits as a signed
    integer) of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text", SMALL_BLOCK_BYTES)):
            found = pa.array(text_fingerprints(block.column("text"), length).view(np.int64))
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("hash"), found], names=["doc_id", "hash", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    return rows.mapInArrow(of, "doc_id long, hash long, fingerprint long")


def grid_cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells in which fingerprints look for others: (row, cell) pairs.

    Each half's 16 segments of 2 bits hold 0, 1 or 2 ones, so a cell is a
    number of 32 bits, with the half in a 33rd.  Vectors one step apart have
    sums of unlike parity: those with an odd sum also visit the cells around
    theirs, and so meet all that are one step away."""
    rows, cells = [], []
    for half in range(2):
        x = (values >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        ones = x - ((x >> np.uint64(1)) & np.uint64(0x55555555))
        cell = ones | np.uint64(half << 32)
        rows.append(np.arange(len(values)))
        cells.append(cell)
        odd = np.flatnonzero(np.bitwise_count(ones & np.uint64(0x55555555)) & 1)
        for s in range(0, 32, 2):
            count = (ones[odd] >> np.uint64(s)) & np.uint64(3)
            for able, step in ((count < 2, 1), (count > 0, -1)):
                rows.append(odd[able])
                cells.append(cell[odd[able]] + np.uint64(step << s) if step > 0 else cell[odd[able]] - np.uint64(1 << s))
    return np.concatenate(rows), np.concatenate(cells)


def near_links(values: np.ndarray, other: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of `values` (and `other`) which hang together by
    steps of at most max_bits; not every pair, but at most one per value."""
    left = values if other is None else np.concatenate((values, other))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            x = waiting.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if near.any():
                found = left[near]
                yield np.full(len(found), x), found
                waiting.extend(found)
                left = left[~near]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all which hang
    together by steps of at most max_bits (3 or fewer).  Cells with very many
    fingerprints are cut into chunks, and every two chunks are compared by a
    task of their own."""
    if max_bits > 3:
        raise ValueError("the grid finds pairs of at most 3 differing bits")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for at in range(0, len(values), 1 << 14):
                rows, cells = grid_cells(values[at : at + (1 << 14)])
                yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(values[at + rows].view(np.int64))], names=["cell", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cells: list[np.ndarray] = []
        for batch in (*batches, None):
            if batch is None:
                if not open_cells:
                    return
                rows = np.concatenate(open_cells, axis=1)
                open_cells = []
            else:
                new = np.stack([batch.column(c).to_numpy().astype(np.int64, copy=False) for c in ("cell", "chunks", "fingerprint")])
                rows = np.concatenate([*open_cells, new], axis=1)
                # The last cell may go on in the next batch.
                same = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
                open_cells, rows = [rows[:, same]], rows[:, ~same]
                if not rows.shape[1]:
                    continue
            cuts = np.concatenate(([0], np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1, [rows.shape[1]]))
            sizes, values = np.diff(cuts), rows[2].view(np.uint64)
            found = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
            small = np.repeat(np.where(sizes <= 16, sizes, 0), sizes)
            place = np.arange(len(values)) - np.repeat(cuts[:-1], sizes)
            for lag in range(1, int(small.max(initial=0))):
                i = np.flatnonzero(place + lag < small)
                i = i[np.bitwise_count(values[i] ^ values[i + lag]) <= max_bits]
                found.append((values[i], values[i + lag]))
            for g in np.flatnonzero(sizes > 16):
                found.extend(near_links(values[cuts[g] : cuts[g + 1]], None, max_bits))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    cells = distinct.select("fingerprint").mapInArrow(visit, "cell long, fingerprint long")
    # Cells over the limit: at most one for every CELL_ROWS rows.
    large = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS).select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.least(i, part) * F.col("parts") + F.greatest(i, part))
    dealt = cells.join(large, "cell", "left").select("cell", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("chunks"), "fingerprint")
    return dealt.repartition("cell", "chunks").sortWithinPartitions("cell", "chunks").mapInArrow(compare, "a long, b long")


def grouped(docs: DataFrame, key: str, text: str, length: int, max_bits: int) -> DataFrame:
    """doc_id, hash, fingerprint and component_id of every document."""
    each = saved(fingerprints(docs, key, text, length), "simhash")
    distinct = saved(each.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")), "simhash-distinct")
    groups = components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = groups.join(distinct, "fingerprint")
    named = linked.join(linked.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fingerprint", "component_id")
    joined = distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "least").alias("component_id"), "copies")
    # A fingerprint of over a thousandth of all rows, of which there can't be a thousand, is looked up where its rows are.
    every = distinct.select(F.sum("copies")).scalar()
    often = F.col("copies") * 1000 > every
    known = saved(joined, "simhash-groups")
    common = F.broadcast(known.where(often).select("fingerprint", "component_id"))
    rest = each.join(common, "fingerprint", "left_anti").join(known.where(~often).drop("copies"), "fingerprint")
    return each.join(common, "fingerprint").unionByName(rest)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most max_bits bits, or
    are joined by a chain of such.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group.  Texts without words (and null ones) have the
    fingerprint zero and are linked like any other.  Repeated rows stay; an empty
    table gives an empty one."""
    found = grouped(docs, key, text, length, max_bits)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group one row stays, with
    the group's smallest id.  If rows repeat that id, it is one of them."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    own = grouped(docs, key, text, SHINGLE_WORDS, MAX_BITS).where(first).groupBy("component_id", "hash").agg(F.count("*").alias("n"))
    chosen = own.groupBy(F.col("component_id").alias("_id")).agg(F.min(F.struct("hash", "n")).alias("c")).select("_id", F.col("c.hash").alias("_hash"), F.col("c.n").alias("_n"))
    chosen = saved(chosen, "chosen")
    rows = docs.withColumns({"_own": F.col(key).cast("long"), "_text": F.xxhash64(text)})
    same = F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    single = rows.join(chosen.where("_n = 1"), same, "left_semi")
    repeated = rows.join(chosen.where("_n > 1"), same, "left_semi").dropDuplicates(["_own", "_text"])
    return single.union(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
