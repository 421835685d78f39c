"""Document quality from its text and from the site it comes from.

A classifier gives each document's own evidence.  Sites, and sections within
sites, have rates of good documents.  These are estimated by empirical Bayes:
a site's rate is drawn towards the rate of all documents, a section's towards
its site's, the more the fewer documents it has.  How strongly is estimated
from how much the rates differ.  Evidence and section rate are then combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.benchmark_leaks import PUNCTUATION
from txnwatch.llm.tables import saved
from txnwatch.llm.texts import blocks, sums_by, utf8, word_hashes, words

HASH_BITS = 16
# Measures of a text's shape beside its words.
SHAPES = 7
MAX_TRAINING_DOCUMENTS = 8000
# A word counts if at least so many training documents have it.
MIN_DOCUMENTS = 5
MIN_DEVIATIONS = 5
EPOCHS, RATE, SHRINK = 30, 0.3, 1e-3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashed words of each text (text, word), and its shape."""
    found, first = words(texts, True, PUNCTUATION)
    n = len(texts)
    word = (word_hashes(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    pairs = np.unique(np.repeat(np.arange(n), np.diff(first)) << HASH_BITS | word)
    text, word = pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)
    data, ends = utf8(texts)
    size = np.maximum(np.diff(ends), 1)
    share = lambda marks: sums_by(marks.astype(np.int64), ends) / size
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    count = np.maximum(np.diff(first), 1)
    shape = np.stack(
        [np.ones(n), share(letter & (data < 97)), share((data < 128) & ~letter & (data > 32)), share(data == 10), np.bincount(text, minlength=n) / count, np.minimum(size / count, 50) / 10, np.log(count) / 10],
        axis=1,
    )
    return text, word, shape


class Classifier:
    """Logistic regression on hashed words and shape."""

    def __init__(self, text: np.ndarray, word: np.ndarray, shape: np.ndarray, good: np.ndarray):
        """The features of labelled texts, and whether each is good."""
        n = len(good)
        # Words whose share among good texts differs from that among others by more than chance.
        sides = [np.bincount(word[(good[text] > 0.5) == side], minlength=1 << HASH_BITS) for side in (True, False)]
        sizes = [max(int(np.sum((good > 0.5) == side)), 1) for side in (True, False)]
        both = sum(sides)
        rate = np.clip(both / max(n, 1), 1e-9, 1 - 1e-9)
        apart = np.abs(sides[0] / sizes[0] - sides[1] / sizes[1]) / np.sqrt(rate * (1 - rate) * (1 / sizes[0] + 1 / sizes[1]))
        kept = ((both >= MIN_DOCUMENTS) & (apart >= MIN_DEVIATIONS))[word]
        text, word = text[kept], word[kept]
        cuts = np.searchsorted(text, np.arange(n + 1))
        self.words, self.shape = np.zeros(1 << HASH_BITS), np.zeros(SHAPES)
        seen, seen_shape = np.full(1 << HASH_BITS, 1e-6), np.full(SHAPES, 1e-6)
        random = np.random.default_rng(3)
        for _ in range(EPOCHS if n else 0):
            for rows in np.array_split(random.permutation(n), max(1, n // 64)):
                at = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in rows])
                own = np.repeat(np.arange(len(rows)), cuts[rows + 1] - cuts[rows])
                score = np.bincount(own, self.words[word[at]], len(rows)) + shape[rows] @ self.shape
                slope = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good[rows]) / len(rows)
                used, back = np.unique(word[at], return_inverse=True)
                g = np.bincount(back, slope[own], len(used)) + SHRINK * self.words[used]
                seen[used] += g * g
                self.words[used] -= RATE * g / np.sqrt(seen[used])
                g = shape[rows].T @ slope
                seen_shape += g * g
                self.shape -= RATE * g / np.sqrt(seen_shape)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The log-odds that each text is good."""
        text, word, shape = features(texts)
        return np.bincount(text, self.words[word], len(texts)) + shape @ self.shape


def train(docs: DataFrame, labels: DataFrame, good: Column, key: str = "doc_id", text: str = "text", sample: int = MAX_TRAINING_DOCUMENTS) -> Classifier:
    """Learn from about `sample` labelled documents, chosen by a hash of their id."""
    marked = labels.select(F.col(key).alias("key"), good.cast("double").alias("good")).where("key is not null and good is not null")
    share = min(1.0, sample / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text")):
            owner, word, shape = features(block.column("text"))
            words_ = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(block) + 1)), pa.int32()), pa.array(word, pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("good"), words_, pa.array(list(shape), pa.list_(pa.float64()))], names=["key", "good", "words", "shape"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(chosen, "key").select("key", "good", "text")
    # At most about `sample` rows of features.
    table = rows.mapInArrow(of, "key long, good double, words array<int>, shape array<double>").toArrow().sort_by("key").combine_chunks()
    found = pa.concat_arrays(table.column("words").chunks) if len(table) else pa.array([], pa.list_(pa.int32()))
    owner = np.repeat(np.arange(len(table)), found.value_lengths().to_numpy())
    shape = np.array(table.column("shape").to_pylist(), float).reshape(-1, SHAPES)
    return Classifier(owner, found.flatten().to_numpy().astype(np.int64), shape, table.column("good").to_numpy())


def logit(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def shrunk(groups: DataFrame, towards: Column) -> DataFrame:
    """Add `rate` to groups of n documents with `good` expected good ones: the
    mean of a beta distribution around `towards`.  Its weight, in documents,
    follows from the spread of the groups' rates beyond what chance gives."""
    around = groups.withColumn("towards", towards)
    chance = F.col("towards") * (1 - F.col("towards"))
    spread = around.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("towards")) ** 2).alias("seen"), F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("most")).first()
    beyond = max(((spread["seen"] or 0) - (spread["chance"] or 0)) / max(spread["most"] or 0, 1e-9), 1e-4)
    weight = max(1 / beyond - 1, 1.0)
    return around.withColumn("rate", (F.col("good") + weight * F.col("towards")) / (F.col("n") + weight)).drop("towards")


def rate_documents(docs: DataFrame, classifier: Classifier, site: Column, section: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rate every document.

    Returns doc_id, evidence (the classifier's probability that it is good),
    site_rate, section_rate, quality (both combined) and keep (quality of a
    half or more).  A null site or section is one of its own; a null text is
    rated as an empty one.  Repeated rows stay."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text")):
            odds = np.clip(classifier.score(block.column("text")), -12, 12)
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("site"), block.column("section"), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "site", "section", "evidence"])

    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("key"), name(site).alias("site"), name(section).alias("section"), F.col(text).alias("text"))
    each = saved(rows.mapInArrow(of, "doc_id long, site string, section string, evidence double"), "evidence")
    sections = saved(each.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "sections")
    overall = sections.agg((F.sum("good") / F.sum("n")).alias("rate")).first()["rate"] or 0.5
    sites = shrunk(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), F.lit(overall))
    within = shrunk(sections.join(sites.select("site", F.col("rate").alias("site_rate")), "site"), F.col("site_rate"))
    both = each.join(within.select("site", "section", "site_rate", F.col("rate").alias("section_rate")), ["site", "section"])
    odds = logit(F.col("evidence")) + logit(F.col("section_rate")) - float(np.log(overall / (1 - overall)))
    rated = both.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return rated.select("doc_id", "evidence", "site_rate", "section_rate", "quality", (F.col("quality") >= 0.5).alias("keep"))
