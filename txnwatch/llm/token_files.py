"""Token-id tables: the ids of many documents joined into long binary arrays,
with Elias-Fano coded document boundaries.

A tokenizer of the `tokenizers` library encodes every text.  The table is
Parquet, so writes are atomic and survive lost executors; each row is a run of
documents in ascending id order:

    slice, before   place of the run: its slice, and the ids before it there
    doc_ids         the documents
    boundaries      their ends in `ids`, Elias-Fano coded
    ids             little-endian unsigned integers of 16 or 32 bits
    width           bytes of one id

Null texts count as empty.  Documents of one id follow each other by text.  An
empty table gives an empty one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import partitions, with_slice, worker_memory
from txnwatch.llm.texts import blocks, words

RUN_SCHEMA = "slice int, before long, doc_ids array<long>, boundaries binary, ids binary, width int"
MAX_CACHED_WORDS = 500_000
# New words that are encoded at once, to bound the memory it takes.
NEW_WORDS = 1 << 15
MARK, LINE_WORDS = "\x01", 256


class Boundaries:
    """Rising integers in Elias-Fano form: about 2 + log2(largest / count)
    bits each.  The low bits of a number are stored as they are; the rest as
    the place of its 1 in a bit string, where `select` finds it again by a
    small directory of counts."""

    def __init__(self, data: bytes):
        self.count, self.low_bits = (int(x) for x in np.frombuffer(data, "<u4", 2))
        end = 8 + (self.count * self.low_bits + 7) // 8
        self.low = np.frombuffer(data, np.uint8, end - 8, 8)
        high = np.frombuffer(data, np.uint8, -1, end)
        self.high = np.concatenate((high, np.zeros(-len(high) % 32, np.uint8))).reshape(-1, 32)
        self.directory = np.concatenate(([0], np.cumsum(np.bitwise_count(self.high).sum(axis=1, dtype=np.uint32), dtype=np.uint32)))

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((largest >> low_bits) + n, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return np.array([n, low_bits], "<u4").tobytes() + pack(low) + pack(high)

    def select(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the places `i`."""
        i = np.asarray(i, np.int64)
        line = np.searchsorted(self.directory, i, side="right") - 1
        ones = np.cumsum(np.unpackbits(self.high[line], axis=1, bitorder="little"), axis=1, dtype=np.int16)
        at = line * 256 + np.argmax(ones == (i - self.directory[line] + 1)[:, None], axis=1)
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[bits >> 3] >> (bits & 7)) & 1).astype(np.int64) << np.arange(self.low_bits) if self.low_bits else np.zeros((len(i), 1), np.int64)
        return ((at - i) << self.low_bits) + low.sum(axis=1)


class WordIds:
    """The ids of words, remembered as far as there is room.  The first words
    of a task hold the frequent ones, so few are ever encoded again.

    encode: gives the ids of a list of words, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, found: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has."""
        coded = found.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        number = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        all_ids, ends = self.ids, self.ends
        if len(at := np.flatnonzero(number < 0)):
            new = [distinct[i] for i in at.tolist()]
            number[at] = np.arange(len(self.known), len(self.known) + len(new))
            parts = [self.encode(new[i : i + NEW_WORDS]) for i in range(0, len(new), NEW_WORDS)]
            all_ids = np.concatenate([all_ids, *(ids.astype(np.int32) for ids, _ in parts)])
            ends = np.concatenate((ends, ends[-1] + np.cumsum(np.concatenate([counts for _, counts in parts]))))
            if room := MAX_CACHED_WORDS - len(self.known):
                self.known.update(zip(new[:room], range(len(self.known), len(self.known) + len(new))))
                self.ends = ends[: len(self.known) + 1].copy()
                self.ids = all_ids[: self.ends[-1]].copy()
        word = number[coded.indices.to_numpy()] if len(found) else np.empty(0, np.int64)
        counts = ends[word + 1] - ends[word]
        skip = ends[word] - (np.cumsum(counts) - counts)
        return all_ids[np.repeat(skip, counts) + np.arange(int(counts.sum()))], counts


def encode_words(ids_of: Callable[[list[str]], list[np.ndarray]], new: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, and how many each has.  Words are encoded in long
    lines, with a control character between them that shows where each ends."""
    (mark,) = ids_of([MARK])
    if len(mark) != 1 or any(MARK in w for w in new):
        each = ids_of(new)
        return np.concatenate(each), np.array([len(x) for x in each])
    lines = [f" {MARK} ".join([*new[i : i + LINE_WORDS], ""]) for i in range(0, len(new), LINE_WORDS)]
    ids = np.concatenate(ids_of(lines))
    ends = np.flatnonzero(ids == mark[0])
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def write_token_runs(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", run_ids: int = 1 << 20) -> None:
    """Encode the texts in ascending `key` order and write them to `path`.

    tokenizer: a tokenizer's JSON text, whose pre-tokenizer must split at ASCII
    white space and drop it, as encoding word by word relies on it.
    end_id: appended to every document.  run_ids: about so many ids a row."""
    spark = docs.sparkSession
    kept = worker_memory(spark)

    def load() -> tuple[WordIds, int]:
        # Spark's tasks use all cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        ids_of = lambda texts: [np.array(x.ids, np.int64) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        return WordIds(lambda new: encode_words(ids_of, new)), 2 if max(model.get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not kept.value:
            kept.value["ids"] = load()
        ids_of, width = kept.value["ids"]
        place, before = None, 0
        for block in (b for batch in batches for b in blocks(batch, "text", run_ids * 4)):
            slices = block.column("slice").to_numpy()
            for a, b in zip(cuts := [0, *(np.flatnonzero(np.diff(slices)) + 1), len(block)], cuts[1:]):
                part = block.slice(a, b - a)
                found, first = words(part.column("text"))
                ids, counts = ids_of(found)
                ends = np.concatenate(([0], np.cumsum(counts)))[first[1:]]
                ids = np.insert(ids, ends, end_id)
                ends += np.arange(1, len(part) + 1)
                if slices[a] != place:
                    place, before = slices[a], 0
                row = {"slice": int(place), "before": before, "doc_ids": part.column("key").to_pylist(), "boundaries": Boundaries.encode(ends), "ids": ids.astype(f"<u{width}").tobytes(), "width": width}
                before += len(ids)
                yield pa.RecordBatch.from_pylist([row], pa.schema([("slice", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("boundaries", pa.binary()), ("ids", pa.binary()), ("width", pa.int32())]))

    rows = with_slice(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "key", 2 * partitions(spark))
    rows.repartition("slice").sortWithinPartitions("slice", "key", "text").mapInArrow(encode, RUN_SCHEMA).write.parquet(path)


def read_token_runs(runs: DataFrame) -> DataFrame:
    """One row per document of a token-id table: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as little-endian
    32-bit integers)."""
    # One row per slice, whose number the writer chose.
    totals = runs.groupBy("slice").agg(F.sum(F.length("ids") / F.col("width")).cast("long").alias("n"))
    table = sorted((r["slice"], r["n"]) for r in totals.collect())
    offsets = dict(zip((s for s, _ in table), np.concatenate(([0], np.cumsum([n for _, n in table], dtype=np.int64))).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            n = len(row["doc_ids"])
            ends = Boundaries(row["boundaries"]).select(np.arange(n))
            starts = np.concatenate(([0], ends[:-1]))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + offsets[row["slice"]]), pa.array(ends - starts), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return runs.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
