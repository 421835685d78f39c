"""Texts of an Arrow batch as numpy arrays: bytes, words and word codes.

The functions here run inside `mapInArrow`; they touch whole batches at once,
so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
# For work whose arrays take very many times as much memory as the text.
SMALL_BLOCK_BYTES = 1 << 20

# ASCII white space, the bytes 9 to 13 and 32.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# A-Z to a-z, every other byte unchanged.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the offset at
    which each begins (with a last one for the end).  Null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES, rows: int = 1 << 15) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most `size` text bytes and `rows` rows, to
    bound the memory of array work; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        end = min(max(int(np.searchsorted(ends, before + size, side="right")), at + 1), at + rows)
        yield batch.slice(at, end - at)
        at = end


def words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = WHITE_SPACE) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts in order, and the index of each text's first
    word (with a last one for the end).  breaks: per byte value, whether it
    separates words."""
    data, offsets = utf8(texts)
    solid = ~breaks[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = solid[heads]
    at = np.flatnonzero(begins)
    kept = data[solid]
    ends = np.empty(len(at) + 1, np.int32)
    ends[-1] = len(kept)
    ends[:-1] = (np.cumsum(solid, dtype=np.int32)[at] - 1) if len(at) else 0
    found = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(LOWER_ASCII[kept] if lower else kept))
    return found, np.searchsorted(at, offsets)


def word_hashes(found: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word: the sum of its bytes' random values times
    powers of an odd number, from differences of one running sum."""
    data, ends = utf8(found)
    if not len(found):
        return np.empty(0, np.uint64)
    n = int(np.diff(ends).max(initial=0)) + 1
    mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    powers = np.cumprod(np.full(max(n, 1), 0xD6E8FEB86659FD93, np.uint64))
    place = np.arange(len(data), dtype=np.int64) - np.repeat(ends[:-1], np.diff(ends))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * powers[place], dtype=np.uint64)))
    out = sums[ends[1:]] - sums[ends[:-1]]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(29))


def sums_by(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values between each two neighbours in `first`, which may be equal."""
    running = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return running[first[1:]] - running[first[:-1]]
