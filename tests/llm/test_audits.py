"""Clusters, license notices and source divergence against plain loops.  All
texts and vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txnwatch.llm import clusters, divergence, licenses

LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [
    (1, None, "en", "a"), (2, "", None, "a"), (3, " \n ", "en", None), (4, "Äpfel cc BY x_y 7", "de", "b"), (5, "same", "en", "a"), (5, "same", "en", "a"),
    (None, "all rights reserved", "en", "b"), (None, None, None, None), (9, "cc by " * 4000, "en", "b"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows with more columns, some named like the operators' own."""
    return spark.createDataFrame([(*r, 1, "x", None) for r in ODD], "doc_id long, text string, lang string, source string, hash int, part string, group string")


def plain_clusters(rows, rounds=10, k=8):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((away(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            own = [v for (_, v), (_, n) in zip(kept, found) if n == j]
            centroids[j] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[j]
    found = assign()
    inertia = Counter()
    for d, j in found:
        inertia[j] += d
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), sha[j]) for (i, _), (d, j) in zip(kept, found))


def test_clusters_equal_plain_loops(spark):
    r = random.Random(2)
    vector = lambda: [r.choice([-1.0, 0.0, 0.5, r.gauss(0, 1)]) for _ in range(64)]
    rows = [(i, vector()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [1.0] * 63 + [None]), (2004, [float("nan")] * 64), (2005, [float("inf")] + [0.0] * 63), (2006, [0.0] * 64)]
    schema = "vec_id long, embedding array<double>, cluster string"
    table = spark.createDataFrame([(*x, "c") for x in rows], schema)
    assert sorted(map(tuple, clusters.cluster(table).collect())) == plain_clusters(rows)
    few = spark.createDataFrame([(*x, "c") for x in rows[:3]], schema)
    assert sorted(map(tuple, clusters.cluster(few).collect())) == plain_clusters(rows[:3])
    assert clusters.cluster(table.where("vec_id between 2000 and 2005")).count() == 0


def test_walk_finds_the_first_of_equally_near_centroids():
    random_ = np.random.default_rng(4)
    for size, k in ((1, 1), (2, 5), (3, 8), (64, 8)):
        values, centroids = random_.integers(-4, 5, (200, size)), random_.integers(-4, 5, (k, size))
        away = ((values[:, None] - centroids) ** 2).sum(axis=2)
        chosen, distance = clusters.nearest(values, centroids)
        assert (chosen == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_base(text):
    own = license_words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_plain_search(spark, odd):
    r = random.Random(8)
    pieces = ["cc", "by", "CC-BY", "general public license", "General Public", "license", "all rights", "Reserved.", "rights", "é", "7", "gnu", "mit"]
    texts = [(i, " ".join(r.choice(pieces) for _ in range(r.randrange(40)))) for i in range(200)]
    rows = [*texts, *((i, t) for i, t, _, _ in ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = lambda x: (str(x[0]), x[1:])
    got = [(x.doc_id, x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) for x in licenses.summarize(licenses.find_notices(docs)).collect()]
    assert sorted(got, key=lambda x: str(x)) == sorted(((i, *plain_base(t)) for i, t in rows), key=lambda x: str(x))
    found = licenses.summarize(licenses.find_notices(odd))
    assert found.count() == len(ODD) and found.where("score < 0 or score > 1 or score is null").count() == 0
    assert licenses.find_notices(odd.limit(0)).count() == 0


def test_edited_notices_are_found(spark):
    notice = next(text for text, label in licenses.NOTICES if label == "bsd" and len(text) > 50).split()
    edited = notice[:6] + ["freely"] + notice[6:12] + notice[13:]
    texts = ["x " * 30 + " ".join(edited) + " y" * 9, " ".join(notice[:9]), " ".join(notice[::-1]), " ".join(notice) + " " + " ".join(notice), "Released under the MIT License."]
    found = {x.doc_id: x.finds for x in licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(f.label, f.start, f.end) for f in found[0]] == [("bsd", 30, 29 + len(edited))] and 0.75 <= found[0][0].share < 1
    assert not found[1] and not found[2]
    assert [(f.start, f.share) for f in found[3]] == [(0, 1), (len(notice), 1)]
    assert [f.label for f in found[4]] == ["mit"]


def plain_divergence(rows, min_docs, top):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        every = sum((counts[lang, s] for s in sources), Counter())

        def price(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own, all_ = {s: price(counts[lang, s]) for s in sources}, price(every)
        for s in sources:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, own[s][t] - all_[t]) for t in kept if counts[lang, s][t] and own[s][t] > all_[t]]
            for kind, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, kind, i, v, k) for k, (i, v) in enumerate(items, 1) if kind == "pair" or k <= top}
    return out


def test_divergence_equals_plain_counts(spark, odd, monkeypatch):
    r = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("ab", "Äc", "d", "Ef") for b in ("", "x", "yz", "é", "qq", "zu", "o")]
    text = lambda: " ".join(vocabulary[min(int(r.expovariate(0.15)), len(vocabulary) - 1)] + r.choice(["", "1", ","]) for _ in range(r.randrange(60)))
    rows = [(i, text(), r.choice(["en", "fr", None]), f"s{min(int(r.expovariate(0.7)), 6)}") for i in range(400)] + ODD + [(999, "lonely words", "it", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    got = list(map(tuple, divergence.divergence(docs, min_docs=5, top=4).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 5, 4)
    assert set(map(tuple, divergence.divergence(odd, min_docs=1).collect())) == plain_divergence(ODD, 1, 50)
    assert divergence.divergence(odd.limit(0)).count() == 0


def test_joint_tables_in_tiles(monkeypatch):
    random_ = np.random.default_rng(3)
    levels, totals = random_.integers(0, 9, (50, 6)), random_.integers(100, 10**6, 6)
    cost = np.stack([divergence.prices(levels[:, j] + 5, int(totals[j])) for j in range(6)], axis=1)
    want = np.abs(cost[:, :, None] - cost[:, None, :]).sum(axis=0)
    assert (cost[:, 0] == [1 + 10**9 * (int(n) + 5) // int(totals[0]) for n in levels[:, 0]]).all()
    for tile in (4, 7, 2048):
        monkeypatch.setattr(divergence, "TILE", tile)
        assert (divergence.joint_distances(levels, totals) == want).all()
