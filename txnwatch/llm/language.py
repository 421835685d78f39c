"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language, or of a
document, from the most frequent down.  The distance of two profiles adds, for
each n-gram of the document, how far out of place it is in the language's
list; one that isn't listed costs the whole length of the list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnwatch.llm.texts import blocks, utf8

UNDETERMINED = "und"
PROFILE_SIZE = 300
MAX_ORDER = 3
# Bytes or letters that are worked on at once.
PART = 1 << 20
MAX_TRAINING_DOCUMENTS = 2000
# Texts of the languages learned score 0.35 or more; random letters about 0.1.
MIN_SCORE = 0.2
PROFILE_SCHEMA = "lang string, gram long, rank int"


def letter_codes() -> np.ndarray:
    """A code per character of the basic plane: the lower-case letter, or 0
    for what isn't a letter."""
    lower = [chr(c).lower() for c in range(0x10000)]
    return np.array([ord(x[0]) if chr(c).isalpha() and ord(x[0]) < 0x10000 else 0 for c, x in enumerate(lower)], np.uint16)


def letters(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter codes of all texts, with one 0 for what is between words and
    around the text, and the index at which each text begins.  The bytes are read
    in parts, so that a very long text needs little more than its codes."""
    data, _ = utf8(texts)
    at = np.concatenate(([0], np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)))
    found, n, low = np.empty(at[-1], np.uint16), 0, 0
    while low < len(data):
        high = min(low + PART, len(data))
        while high < len(data) and data[high] & 0xC0 == 0x80:
            high += 1
        points = np.frombuffer(data[low:high].tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        if n + len(points) > len(found):
            raise ValueError("a text isn't valid UTF-8")
        # Letters beyond the basic plane share its last codes.
        part = codes[np.where(points < 0x10000, points, 0)]
        far = np.flatnonzero(points >= 0x10000)
        if len(far):
            part[far] = [0xF000 + ord(c) % 0xFFF if (c := chr(p)).isalpha() else 0 for p in points[far]]
        found[n : n + len(part)] = part
        n, low = n + len(part), high
    found = np.insert(found, at[:-1], 0)
    at = at + np.arange(len(at))
    gap = found == 0
    kept = ~gap
    kept[1:] |= gap[1:] & ~gap[:-1]
    kept[at[:-1]] = True
    sizes = np.add.reduceat(kept, at[:-1], dtype=np.int64) if len(texts) else []
    return found[kept], np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs (or its counts' sum)."""
    order = None if counts is None else np.argsort(keys, kind="stable")
    keys = np.sort(keys) if order is None else keys[order]
    cuts = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    sums = np.diff(np.concatenate((cuts, [len(keys)]))) if order is None else np.add.reduceat(counts[order], cuts) if len(cuts) else counts
    return keys[cuts], sums


def top_grams(texts: pa.Array, codes: np.ndarray, size: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent n-grams of every text: text, gram, count and rank.

    Grams of 1 to 3 letters or word edges; those of equal count rank by gram.
    size: how many of each text, all if None."""
    found, at = letters(texts, codes)
    low48, parts = np.uint64(0xFFFFFFFFFFFF), []
    for begin in range(0, len(found), PART):
        # The grams that begin in this part may end in the next.
        letter = found[begin : begin + PART + MAX_ORDER - 1].astype(np.uint64)
        text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(np.clip(at, begin, begin + len(letter)))) << np.uint64(48)
        key = text | letter
        grams = [key[:PART][letter[:PART] > 0]]
        for n in range(1, min(MAX_ORDER, len(letter))):
            key = ((key[:-1] & low48) << np.uint64(16) & low48 | letter[n:]) | text[n:]
            grams.append(key[:PART][(text[n:] == text[:-n])[:PART]])
        parts.append(counted(np.concatenate(grams)))
    if not parts:
        return (np.empty(0, np.int64),) * 4
    every, counts = parts[0] if len(parts) == 1 else counted(*map(np.concatenate, zip(*parts)))
    which = (every >> np.uint64(48)).astype(np.int64)
    if size is not None:
        # Of each text, only grams that reach the count of its size-th can rank.
        several = counts > 1
        rich = np.bincount(which[several], minlength=len(texts)) >= size
        kept = np.flatnonzero(several | ~rich[which])
        every, counts, which = every[kept], counts[kept], which[kept]
    order = np.argsort((which << 32) - counts, kind="stable")
    which, counts, gram = which[order], counts[order], (every & low48).astype(np.int64)[order]
    rank = np.arange(len(which)) - np.searchsorted(which, which)
    kept = slice(None) if size is None else rank < size
    return which[kept], gram[kept], counts[kept], rank[kept]


def train(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id", size: int = PROFILE_SIZE, sample: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """Profiles (lang, gram, rank) of all languages among the rows.

    Rows without a text or a language are left out.  sample: about how many
    documents of each language to learn from, chosen by a hash of the id."""
    rows = labelled.select(F.col(key).cast("string").alias("key"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    shares = rows.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for block in (b for batch in batches for b in blocks(batch, "text", PART)):
            names = block.column("lang").dictionary_encode()
            which, gram, counts, _ = top_grams(block.column("text"), codes, None)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(which)).cast(pa.string()), pa.array(gram), pa.array(counts)], names=["lang", "gram", "n"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("rank", rank).where(F.col("rank") < size).select("lang", "gram", "rank")


def recognizer(profiles: DataFrame, size: int = PROFILE_SIZE) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their languages and scores."""
    # Languages times profile size rows.
    learned = profiles.orderBy("lang", "rank").toPandas()
    names = sorted(learned["lang"].unique())
    grams = np.unique(learned["gram"].to_numpy(np.int64))
    place = np.full((len(grams) + 1, max(len(names), 1)), -1, np.int64)
    place[np.searchsorted(grams, learned["gram"]), [names.index(x) for x in learned["lang"]]] = learned["rank"]
    codes = letter_codes()

    def recognize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        which, gram, _, rank = top_grams(texts, codes, size)
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        counts = np.bincount(which, minlength=len(texts))
        some = np.flatnonzero(counts)
        if names and len(some):
            at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            listed = place[np.where(grams[at] == gram, at, len(grams))]
            away = np.where(listed < 0, size, np.abs(listed - rank[:, None]))
            total = np.add.reduceat(away, np.searchsorted(which, some), axis=0)
            best = np.argmin(total, axis=1)
            lang[some] = np.array(names, object)[best]
            score[some] = 1 - total[np.arange(len(some)), best] / (counts[some] * size)
        return lang, score

    return recognize


def identify(docs: DataFrame, profiles: DataFrame, key: str = "doc_id", text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """doc_id, lang_pred and score for every row.

    score: 1 minus the distance's share of the largest possible, so 1 for a
    text whose n-grams rank as in the language and 0 for one that has none of
    them.  A null text, or one without a letter, is `und` with score 0.  Of
    equally near languages the first by name is taken.  Repeated rows give
    repeated rows, an empty table an empty one; without profiles all is `und`."""
    recognize = recognizer(profiles, size)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text", PART)):
            lang, score = recognize(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(lang, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(of, "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows, with all their columns, whose text is in one of the profiles'
    languages: it has letters and scores at least min_score."""
    recognize = recognizer(profiles, size)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, text, PART)):
            lang, score = recognize(block.column(text))
            yield block.filter(pa.array((lang != UNDETERMINED) & (score >= min_score)))

    return docs.mapInArrow(keep, docs.schema)


def remainder(key: str, parts: int) -> Column:
    """Which of `parts` folds an id belongs to: its text's CRC-32 modulo parts."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts

