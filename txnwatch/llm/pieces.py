"""SentencePiece encoding and decoding by suffix-array matching.

For a byte-pair model of the sentencepiece library.  The distinct words of a
batch are joined into one text with a suffix array.  A binary search finds the
range of suffixes that begin with each piece, so all places where pieces occur.
These are the edges of a graph from character to character; sorted by their
end, they are relaxed from left to right, for all words at once.

Byte-pair encoding has one path through that graph.  Whether a piece can follow
another depends on the two alone: merging the characters of both must never
join across their border.  So an edge is valid if it fits the last piece of the
valid path to its start, and each character has at most one valid edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import worker_memory
from txnwatch.llm.texts import blocks, utf8
from txnwatch.llm.token_files import WordIds

SPACE = "▁"
# Kinds of pieces in a model file.
NORMAL, BYTE = 1, 6
# In place of a piece: a character that becomes bytes, and a place without a path.
ALONE, UNREACHED = -1, -2


class PieceModel:
    """The pieces of a model file, and which of them can stand side by side."""

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(data)
        normal, trainer = model.normalizer_spec, model.trainer_spec
        if trainer.model_type != 2 or not trainer.byte_fallback or normal.name != "identity" or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("needs a byte-pair model with byte fallback that leaves texts as they are")
        self.text = [p.piece for p in model.pieces]
        self.kind = np.array([p.type for p in model.pieces])
        self.bytes = np.zeros(256, np.int64)
        self.bytes[[int(self.text[i][1:-1], 16) for i in np.flatnonzero(self.kind == BYTE)]] = np.flatnonzero(self.kind == BYTE)
        self.ids = {self.text[i]: int(i) for i in np.flatnonzero(self.kind == NORMAL)}
        if any(SPACE in x.lstrip(SPACE) or ("\n" in x and len(x) > 1) for x in self.ids):
            raise ValueError("a piece reaches over a space or a line break")
        self.score = [p.score for p in model.pieces]
        self.fits: dict[int, bool] = {}
        raw = [bytes([int(x[1:-1], 16)]) if k == BYTE else x.replace(SPACE, " ").encode() if k == NORMAL else b"" for x, k in zip(self.text, self.kind)]
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.ends = np.concatenate(([0], np.cumsum([len(x) for x in raw])))
        # Characters by number from 1, for sorting; 0 ends a word.
        self.letters = {c: i + 1 for i, c in enumerate(sorted({c for x in self.ids for c in x}))}
        if not self.letters.keys() <= self.ids.keys():
            raise ValueError("a character of a piece isn't a piece")
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[[ord(c) for c in self.letters]] = list(self.letters.values())
        self.unknown = len(self.letters) + 1
        # Pieces that merging can't reach are never used.
        pieces = [x for x in self.ids if self.merged(x) == [x]]
        self.lengths = np.array([len(x) for x in pieces])
        self.longest = int(self.lengths.max())
        self.width = -(-self.longest // 4)
        keys = np.zeros((len(pieces), self.width * 4), np.uint64)
        for row, x in zip(keys, pieces):
            row[: len(x)] = [self.letters[c] for c in x]
        self.low = self.packed(keys)
        keys[np.arange(keys.shape[1]) >= self.lengths[:, None]] = 0xFFFF
        self.high = self.packed(keys)
        self.numbers = np.array([self.ids[x] for x in pieces])

    @staticmethod
    def packed(keys: np.ndarray) -> np.ndarray:
        """Rows of characters as fewer, larger numbers that sort alike."""
        parts = keys.reshape(len(keys), -1, 4) << np.array([48, 32, 16, 0], np.uint64)
        return np.bitwise_or.reduce(parts, axis=2)

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging of a short text, best piece first, then leftmost."""
        parts = list(text)
        while True:
            able = [(-self.score[self.ids[x]], i) for i in range(len(parts) - 1) if (x := parts[i] + parts[i + 1]) in self.ids]
            if not able:
                return parts
            i = min(able)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fit(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces stays as it is when merged together."""
        pairs, back = np.unique(before << 32 | after, return_inverse=True)
        known = self.fits
        for pair in pairs.tolist():
            if pair not in known:
                a, b = self.text[pair >> 32], self.text[pair & 0xFFFFFFFF]
                known[pair] = self.merged(a + b) == [a, b]
        return np.array([known[p] for p in pairs.tolist()], bool)[back]

    def suffix_array(self, codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The places of the text in the order of what follows them, up to the
        longest piece, and the packed characters at each place."""
        padded = np.concatenate((codes, np.zeros(self.width * 4, np.int64))).astype(np.uint64)
        n = len(codes)
        four = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
        columns = [four[4 * k : 4 * k + n] for k in range(self.width)]
        order, size = np.argsort(four[:n]), 1
        rank = np.zeros(n + self.width * 4, np.uint64)
        last = four[:n][order]
        # From the order by so many characters to that by twice as many.
        while True:
            rank[order] = np.concatenate(([1], 1 + np.cumsum(last[1:] != last[:-1])))
            if size >= self.width:
                return order, [c[order] for c in columns]
            key = rank[:n] << np.uint64(32) | rank[4 * size : 4 * size + n]
            order, size = np.argsort(key), size * 2
            last = key[order]

    def ranges(self, columns: list[np.ndarray], keys: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of all keys at once in the sorted suffixes."""
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(columns[0]))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(columns[0]) - 1)
            less, same = np.zeros(len(keys), bool), np.ones(len(keys), bool)
            for k, column in enumerate(columns):
                there = column[middle]
                less |= same & (there < keys[:, k])
                same &= there == keys[:, k]
            if after:
                less |= same
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words, in which spaces are already SPACE, and
        how many each word has."""
        points = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), "<u4")
        lengths = np.array([len(w) for w in words])
        stops = np.cumsum(lengths + 1) - 1
        begins = stops - lengths
        codes = self.codes[points].astype(np.int64)
        codes[codes == 0] = self.unknown
        codes[stops] = 0
        order, columns = self.suffix_array(codes)
        first, last = self.ranges(columns, self.low, False), self.ranges(columns, self.high, True)
        counts = last - first
        piece = np.repeat(np.arange(len(counts)), counts)
        start = order[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        end, number = start + self.lengths[piece], self.numbers[piece]
        # A character in no piece is an edge too; it becomes bytes.
        alone = np.flatnonzero(codes == self.unknown)
        start, end, number = np.concatenate((start, alone)), np.concatenate((end, alone + 1)), np.concatenate((number, np.full(len(alone), ALONE)))
        begin = np.repeat(begins, lengths + 1)[start]
        place = end - begin
        sort = np.argsort(place, kind="stable")
        start, end, number, head, place = start[sort], end[sort], number[sort], (start == begin)[sort], place[sort]
        # By character: the last piece of the path to it, and where that piece begins.
        reached, origin = np.full(len(codes), UNREACHED), np.zeros(len(codes), np.int64)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1, [len(place)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            s, e, p = start[a:b], end[a:b], number[a:b]
            before = np.where(head[a:b], ALONE, reached[s])
            good = (before != UNREACHED) & ((before == ALONE) | (p == ALONE))
            ask = np.flatnonzero((before >= 0) & (p >= 0))
            if len(ask):
                good[ask] = self.fit(before[ask], p[ask])
            reached[e[good]], origin[e[good]] = p[good], s[good]
        # Walk back from the end of every word, all words at once.
        word, at, steps = np.arange(len(words)), stops, []
        while len(word):
            if (reached[at] == UNREACHED).any():
                raise ValueError("a word has no path of pieces")
            steps.append((word, at, reached[at]))
            at = origin[at]
            word, at = word[at > begins[word]], at[at > begins[word]]
        word, at, ids = (np.concatenate(x) for x in zip(*steps))
        sort = np.argsort(at)  # words lie one after another
        word, at, ids = word[sort], at[sort], ids[sort]
        lone = np.flatnonzero(ids == ALONE)
        if len(lone):
            coded = [chr(c).encode() for c in points[at[lone] - 1]]
            sizes = np.ones(len(ids), np.int64)
            sizes[lone] = [len(x) for x in coded]
            word, ids = np.repeat(word, sizes), np.repeat(ids, sizes)
            ids[ids == ALONE] = self.bytes[np.frombuffer(b"".join(coded), np.uint8)]
        return ids, np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.StringArray:
        """The texts of id sequences that begin at the places `first` (with a
        last one for the end): the pieces' characters without the leading space."""
        sizes = np.diff(self.ends)[ids]
        skip = self.ends[ids] - (np.cumsum(sizes) - sizes)
        data = self.data[np.repeat(skip, sizes) + np.arange(sizes.sum())]
        at = np.concatenate(([0], np.cumsum(sizes)))[first]
        some = np.diff(at) > 0
        kept = np.ones(len(data), bool)
        kept[at[:-1][some]] = False
        at = at - np.concatenate(([0], np.cumsum(some)))
        return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data[kept]))


def units(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The parts of texts that no piece reaches over, spaces included, and the
    index of each text's first.  A text that isn't empty gets a space in front;
    a part begins with a run of spaces or beside a line break."""
    data, offsets = utf8(texts)
    some = np.diff(offsets) > 0
    line = np.insert(data, offsets[:-1][some], 32)
    offsets = offsets + np.concatenate(([0], np.cumsum(some)))
    space, newline = line == 32, line == 10
    begins = space | newline
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= newline[:-1]
    begins[offsets[:-1][some]] = True
    at = np.flatnonzero(begins)
    ends = np.concatenate((at, [len(line)])).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(line)), np.searchsorted(at, offsets)


def encode_and_restore(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text into piece ids, and decode them again.

    model: the content of a model file.  Returns doc_id, ids, n_tokens, and
    restored: whether decoding gives back the text (with a space for each
    U+2581, which stands for a space in pieces).  A null or empty text has no
    ids."""
    pieces = PieceModel(model)
    kept = worker_memory(docs.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = kept.value.setdefault("ids", WordIds(lambda new: pieces.encode([x.replace(" ", SPACE) for x in new])))
        for block in (b for batch in batches for b in blocks(batch, "text")):
            found, first = units(block.column("text"))
            ids, counts = ids_of(found)
            ends = np.concatenate(([0], np.cumsum(counts)))[first]
            texts = pc.replace_substring(pc.fill_null(block.column("text"), ""), SPACE, " ")
            same = pc.equal(pieces.decode(ids, ends), texts)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("key"), lists, pa.array(np.diff(ends), pa.int64()), same], names=["doc_id", "ids", "n_tokens", "restored"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(of, "doc_id long, ids array<int>, n_tokens long, restored boolean")
