"""The text-corpus operators against brute force, round trips and held-out
labels.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from txnwatch.llm import benchmark_leaks, language, main_text, minhash, personal_data, pieces, queries, recurrent_lm, simhash, site_quality, token_files
from txnwatch.operators.components import components
from txnwatch.session import checkpoint_root

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}

# Null, empty, blank, repeated, very long, non-Latin; ids repeated and null.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One  two\nthree four FIVE six"), (6, "One  two\nthree four FIVE six"),
    (7, "word " * 30000), (8, "x" * 50000), (9, "日本語 😀 Été a▁b"), (9, "same id"), (None, "no id"), (None, None), (12, "1 2 3 4 " * 500),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows with more columns, some named like the operators' own."""
    rows = [(i, t, "x", 1, 0.5, None) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, slice string, fingerprint int, score double, lang string")


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.limit(0)


def words(text):
    return re.findall("[^ \t-\r]+", (text or "").translate(ASCII_LOWER))


def first(value):
    return (value is not None, 0 if value is None else value)


def simhash_of(text):
    w = words(text)
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, odd):
    texts = [(i, f"{' '.join(f'w{(i % 7) * 100 + k}' for k in range(60))} {i % 3}") for i in range(100, 190)]
    docs = spark.createDataFrame([(i, t) for i, t in texts + ODD if i is not None], "doc_id long, text string")
    rows = [(r.doc_id, r.text, simhash_of(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][2] ^ rows[b][2]).bit_count() <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = sorted((i, f"{f:016x}", min(rows[k][0] for k in range(len(rows)) if group[k] == group[n])) for n, (i, _, f) in enumerate(rows))
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(odd).count() == len(ODD)


def test_one_row_of_each_group_stays(spark, odd, nothing):
    text = " ".join(f"w{k}" for k in range(300))
    other = " ".join(f"v{k}" for k in range(300))
    rows = [(3, text), (1, text + " x"), (1, text + " x"), (1, other), (2, other), (4, None), (5, ""), (None, "alone in the world"), (None, "alone in the world")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((first(r.doc_id), r.text) for r in kept if r.text and r.doc_id) in ([((True, 1), other)], [((True, 1), text + " x")], [((True, 1), other), ((True, 1), text + " x")])
    assert len([r for r in kept if r.doc_id == 4]) == 1 and not [r for r in kept if r.doc_id in (2, 3, 5)] and len([r for r in kept if r.doc_id is None]) == 1
    assert simhash.one_of_each(odd).columns == odd.columns
    assert simhash.near_duplicates(nothing).count() == simhash.one_of_each(nothing).count() == 0


def test_grid_finds_every_pair_of_three_bits():
    random = np.random.default_rng(1)
    one = random.integers(0, 1 << 63, 300, np.uint64)
    other = one.copy()
    for k in range(3):
        other ^= np.uint64(1) << random.integers(0, 64, 300, np.uint64)
    for a, b in zip(one, other):
        cells = [set(simhash.grid_cells(np.array([x]))[1].tolist()) for x in (a, b)]
        assert cells[0] & cells[1]


def test_large_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    values = sorted({1 << a | 1 << b for a in range(12) for b in range(12)})
    found = components(simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long")))
    assert {(r.node, r.component) for r in found.collect()} == {(v, 1) for v in values}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@needs_tokenizers
def test_token_table_round_trip(spark, odd, nothing, tmp_path):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    with open(file) as f:
        text = f.read()
    token_files.write_token_runs(odd, str(tmp_path / "ids"), text, 1, run_ids=1000)
    got = token_files.read_token_runs(spark.read.parquet(str(tmp_path / "ids"))).orderBy("start").collect()
    start, want = 0, []
    for i, t in sorted(ODD, key=lambda r: (first(r[0]), r[1] is not None, r[1] or "")):
        ids = Tokenizer.from_str(text).encode(t or "", add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    token_files.write_token_runs(nothing, str(tmp_path / "none"), text, 1)
    assert token_files.read_token_runs(spark.read.schema(token_files.RUN_SCHEMA).parquet(str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("steps", [[0], [5], [0, 0, 0, 3], [1] * 700, [10**9, 0, 1, 10**6]])
def test_boundaries_select_what_was_stored(steps):
    values = np.cumsum(steps)
    assert token_files.Boundaries(token_files.Boundaries.encode(values)).select(np.arange(len(values))).tolist() == values.tolist()


@needs_tokenizers
def test_pieces_equal_the_library(spark, odd, nothing):
    import sentencepiece

    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(file)
    with open(file, "rb") as f:
        model = f.read()
    got = pieces.encode_and_restore(odd, model).collect()
    assert sorted((first(r.doc_id), r.ids) for r in got) == sorted((first(i), library.encode(t or "")) for i, t in ODD)
    assert all(r.restored for r in got)
    assert pieces.encode_and_restore(nothing, model).count() == 0


def test_edited_fingerprints(odd, nothing):
    got = minhash.in_hex(minhash.edited_fingerprints(odd)).collect()
    rows = sorted(ODD, key=lambda r: (first(r[0]), r[1] is not None, r[1] or ""))
    texts = [t or "" for _, t in rows]
    want = []
    for k, t in enumerate(texts):
        after = texts[(k + 1) % len(texts)]
        want.append((first(rows[k][0]), len(t), hashlib.sha256((t[: len(t) - len(t) // 4] + after[: len(t) // 4]).encode()).hexdigest()))
    assert sorted((first(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    assert len({r.fingerprint for r in got if r.doc_id in (5, 6)}) == 1
    assert minhash.edited_fingerprints(nothing).count() == 0


def test_fingerprints_estimate_jaccard():
    texts = [" ".join(f"w{i}" for i in range(a, a + 400)) for a in (0, 100, 1000)]
    a, b, c = minhash.signatures(pa.array(texts)).astype(np.uint8)
    assert abs(minhash.likeness(a[None], b[None])[0] - 296 / 496) < 0.15
    assert minhash.likeness(a[None], c[None])[0] < 0.05


def test_near_copies_equal_all_pairs(spark, odd, nothing):
    """Edited copies of 40 texts, some in chains, and texts that share only a passage."""
    random = np.random.default_rng(5)
    texts = []
    for g in range(40):
        base = [f"g{g}w{i}" for i in range(120)]
        for _ in range(1 + g % 9):
            words_ = list(base)
            for at in random.integers(0, 120, g % 4):
                words_[at] = f"new{random.integers(1 << 30)}"
            texts.append(" ".join(words_))
            base = words_ if g % 5 == 0 else base
    shared = " ".join(f"s{i}" for i in range(60))
    texts += [f"{shared} {' '.join(f'own{g}x{i}' for i in range(60))}" for g in range(60)] + texts[:3]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    got = dict(minhash.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert sum(got[i] == got[j] for i, j in pairs) >= 0.99 * len(pairs) and len(pairs) > 200
    assert all(group[i] == group[near] for i, near in got.items())

    found = sorted(((first(r.doc_id), r.near_id) for r in minhash.near_copies(odd).collect()), key=str)
    assert len(found) == len(ODD) and {n for (_, i), n in found if i in (1, 2, 3)} == {1} and {n for (_, i), n in found if i in (5, 6)} == {5}
    assert minhash.near_copies(nothing).count() == 0


def test_languages_are_told_apart(spark, data_dir, odd, nothing):
    docs = queries.read(spark, f"{data_dir}/sf0.01", "documents")
    found = queries.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    profiles = language.train(docs)
    got = {r.doc_id: r for r in language.identify(odd, profiles).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 12)] == ["und"] * 4 and got[1].score == 0
    assert language.identify(odd, language.train(nothing)).where("lang_pred != 'und'").count() == 0
    assert language.in_known_languages(docs, profiles).count() == docs.count()
    assert language.in_known_languages(odd, profiles).columns == odd.columns


def test_long_texts_are_read_in_parts(monkeypatch):
    texts = pa.array(["Été 日本語 😀 a1b  c " * 40, None, "", "ab cd, ef " * 90, "9"])
    codes = language.letter_codes()
    for size in (None, 20):
        whole = language.top_grams(texts, codes, size)
        with monkeypatch.context() as m:
            m.setattr(language, "PART", 7)
            assert all((a == b).all() for a, b in zip(whole, language.top_grams(texts, codes, size)))


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()] if kind != "email" else []
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, form in FORMS.items() for m in re.finditer(form, text or "") if valid(k, m[0]))


def test_personal_data_equals_plain_search(spark, odd, nothing):
    # Invented addresses and numbers.
    texts = [
        "a@b.c_d@e.f x@y a@b@c.d é😀 q.w+1@m-n.co.uk. 1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.255", "card 4111 1111 1111 1111, +1 (743) 555-3824 +12 +123456789012345678",
        ".".join("1" * 3000), "x" * 50000 + "@", "+5" + "(" * 5000, "ab.c@d.e-" * 500, None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in personal_data.find(docs).orderBy("doc_id").collect()] == [plain_spans(t) for t in texts]
    assert personal_data.masked(docs).where("doc_id = 1").first().text == "card <card>, <phone> +12 +123456789012345678"
    assert personal_data.find(odd).count() == len(ODD) and personal_data.find(nothing).count() == 0
    assert sorted(first(r.text) for r in personal_data.masked(odd).collect()) == sorted(first(t) for _, t in ODD)


def test_contexts_reveal_unknown_identifiers(spark):
    # Invented card numbers and account references in one context.
    cards = ["4111111111111111", "5500000000000004", "340000000000009", "30000000000004", "6011000000000004", "3530111333300000", "4012888888881881", "5555555555554444", "4222222222222", "378282246310005", "371449635398431"]
    texts = [f"please charge account {c} today" for c in cards] + ["please charge account KX-20394857 today", "part number KX-99999999 fits"]
    got = {r.doc_id: r.spans for r in personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[len(cards)] == "id:22:33" and got[len(cards) + 1] == ""


def test_labels_reveal_keys(spark):
    # Invented keys: those in a labelled place are found, of any shape, a checksum elsewhere isn't.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    texts = [f'word{i} Token = "{k}" and word{i * 7}' for i, k in enumerate(keys)] + ['see token: "Zq-48-11-90-2x" now', f"file x{keys[0][::-1]} or {keys[1][::-1]} is whole"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.spans for r in personal_data.find(docs).orderBy("doc_id").collect()]
    assert got[:12] == [f"id:{t.index(k)}:{t.index(k) + 40}" for t, k in zip(texts, keys)]
    assert got[12:] == [f"id:{texts[12].index('Zq')}:{texts[12].index('Zq') + 14}", ""]
    assert personal_data.masked(docs).where("doc_id = 0").first().text == 'word0 Token = "<id>" and word0'


def test_many_matches_are_placed(spark):
    text = "+4930123456, " * 3000
    (r,) = personal_data.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert r.spans == plain_spans(text) and r.n_phone == 3000


def test_edited_benchmark_items_are_found(spark, odd, nothing):
    item = [f"term{k}" for k in range(40)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, " ".join(f"other{k}" for k in range(20)))], "item_id long, text string")
    edited = [w for k, w in enumerate(item) if k % 13 != 5]
    edited[20] = "changed"
    texts = {1: "before " * 50 + ", ".join(item).upper() + " after" * 50, 2: " ".join(["some words", *edited]), 3: " ".join(item[:8]) + " and so on", 4: None, 5: "before after"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found.keys() == {(1, "1"), (2, "1")}
    assert (found[1, "1"].share, found[1, "1"].start, found[1, "1"].end) == (1, 50, 89)
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, items).collect()} == {3, 4, 5}
    assert benchmark_leaks.find_leaks(odd, items).count() == 0 and benchmark_leaks.find_leaks(docs, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_items_with_a_single_seed_are_found(spark):
    places = [f"place{i}" for i in range(20)]
    items = spark.createDataFrame([*((x, f"What is the capital of {x}?") for x in places), ("short", "Name three rivers")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "Quiz: what is the capital of place7? Think."), (2, "Now name three rivers."), (3, "What is the capital of nowhere?")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.share) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert got == {(1, "place7", 1.0), (2, "short", 1.0)}


def test_alignment_equals_the_full_table():
    random = np.random.default_rng(5)
    for _ in range(30):
        a, b = random.integers(0, 4, random.integers(1, 12)), random.integers(0, 4, random.integers(1, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert benchmark_leaks.align(a, b)[0] == table.max()


def test_language_model_scores(spark, data_dir, odd, nothing):
    got = queries.document_scores(spark, f"{data_dir}/sf0.001").collect()
    docs = {r.doc_id: r.text for r in queries.read(spark, f"{data_dir}/sf0.001", "documents").collect()}
    tokens = {i: [*words(t), None] for i, t in docs.items()}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), abs_tol=1e-6)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert recurrent_lm.score_documents(odd, odd).count() == len(ODD)
    assert recurrent_lm.score_documents(nothing, odd).count() == 0
    assert all(r.score <= 0 for r in recurrent_lm.score_documents(odd, nothing).collect())


def test_language_model_learns_from_every_document(spark):
    training = spark.createDataFrame([(12, "a b c d " * 160_000)], "doc_id long, text string")
    row = recurrent_lm.score_documents(spark.createDataFrame([(1, "a b c d " * 50)], "doc_id long, text string"), training).first()
    assert row.score > 0.2 * row.base_score


def test_weights_are_averaged_in_levels(spark, monkeypatch):
    words_ = ["a", "b", "c", "d"]
    docs = spark.createDataFrame([(i, " ".join(words_[(i + k) % 4] for k in range(400))) for i in range(50)], "doc_id long, text string")
    monkeypatch.setattr(recurrent_lm, "TASK_WORDS", 4000)
    once = [r.score for r in recurrent_lm.score_documents(docs, docs).orderBy("doc_id").collect()]
    monkeypatch.setattr(recurrent_lm, "AVERAGED_AT_ONCE", 2)
    levels = [r.score for r in recurrent_lm.score_documents(docs, docs).orderBy("doc_id").collect()]
    assert np.allclose(once, levels, rtol=0.02)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><a href="/">Home, sweet, home</a></nav><div class="cookie-notice">We use cookies, many of them.</div>
<div id="page"><article><h1>Fish &amp;  chips</h1><p><b>A plain dish,<br>loved by many.<p>Short.</p><ul><li>Cod<li>Salt</ul></article>
<div class="comments"><p>First comment, with, many, commas.</p></div><aside>See also</aside></div><form>Name <input></form><footer>&copy; 2025</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>" * 3000 + "deep"), (5, "u", "<div>" * 3000 + "a &lt; b"), (6, "u", "<nav>menu</nav>")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert got == {1: "Fish & chips\nA plain dish, loved by many.\nShort.\nCod\nSalt", 2: "", 3: "", 4: "deep", 5: "a < b", 6: ""}


SIX = "".join(f"<p>Paragraph {i}, with a comma.</p>" for i in range(6))
SIX_LINES = [f"Paragraph {i}, with a comma." for i in range(6)]


@pytest.mark.parametrize("page", [
    "<article><p>Lead</p><div>%s</div><h2>More</h2><ul><li>Item</ul><section>Short</section>Bare <b>text</b></article>",
    "<article><p>Lead</p><div><div>%s</div></div><h2>More</h2><ul><li>Item</ul><section>Short</section>Bare <b>text</b></article>",
    "<div><p>Lead</p><div>%s</div><h2>More</h2><ul><li>Item</ul><section>Short</section>Bare <b>text</b></div>",
])
def test_text_beside_the_best_element_is_kept(page):
    links = "<ul><li><a href='/'>Elsewhere</a></ul>"
    assert main_text.main_text(f"<body>{links}{page % (SIX + '</div>' + links + '<div>')}</body>").split("\n") == ["Lead", *SIX_LINES, "More", "Item", "Short", "Bare text"]


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article>%s</article><div class="sidebar">Other, things</div></div>',
    '<div class="elementor-widget-theme-post-content">%s</div><div class="comments"><p>First, comment</p></div>',
    '<form><div><main>%s</main></div><div class="menu">Home</div></form>',
    '<form id="page"><div>%s</div></form><form>Name <input></form>',
    '<article>%s</article><div class="comments"><article class="comment"><p>A, much, longer, comment, with, so, many, commas, in, it, that, it, has, more, points</p></article></div>',
])
def test_wrappers_named_like_notices_keep_their_article(page):
    assert main_text.main_text(f"<body>{page % SIX}</body>").split("\n") == SIX_LINES


@pytest.mark.parametrize("page,more", [
    ('<article>%s<h2 id="social-impact">Impact</h2><h2 id="related-work">Work</h2></article>', ["Impact", "Work"]),
    ('<article>%s<div class="related-work"><p>Earlier work, at length.</p></div><p class="social">Social matters.</p></article>', ["Earlier work, at length.", "Social matters."]),
    ('<article>%s<div class="related"><a href="/">More, of, this</a></div><div class="ad-slot">Buy, now</div><div id="comments"><p>First!</p></div></article>', []),
    ("<article>%s</article><article>A short one.</article>", ["A short one."]),
    ("<article>%s</article><article><a href='/'>A teaser, for another page</a></article>", []),
])
def test_names_within_an_article(page, more):
    assert main_text.main_text(f"<body>{page % SIX}</body>").split("\n") == [*SIX_LINES, *more]


def test_article_of_one_link():
    assert main_text.main_text("<body><nav>Home</nav><article><p><a href='/x'>Read it there</a></p></article></body>") == "Read it there"


def test_deep_pages_take_linear_time():
    start = time.perf_counter()
    assert main_text.main_text("<div>x" * 8000).count("\n") == 7999
    main_text.main_text("<div>x" * 8000 + "</section>" * 8000)
    assert time.perf_counter() - start < 2


def test_odd_page_tables(spark):
    rows = [(1, "u", PAGE, "t"), (1, "u", PAGE, "t"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in main_text.extract(pages).collect())[0] == 0 and main_text.extract(pages).count() == 3
    assert main_text.extract(pages.limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, data_dir, odd):
    from pyspark.sql import functions as F

    docs, labels = (queries.read(spark, f"{data_dir}/sf0.1", x) for x in ("documents", "labels"))
    held, good = language.remainder("doc_id", 4) == 2, F.expr("quality = 1 and toxic = 0")
    model = site_quality.train(docs, labels.where(~held), good)
    rated = site_quality.rate_documents(docs.where(held), model, F.col("source"), F.col("lang")).select("doc_id", "keep").join(labels, "doc_id").select("keep", good.alias("good")).collect()
    kept = [r.keep for r in rated if r.good]
    assert sum(kept) > 0.97 * len(kept)
    assert sum(r.keep == r.good for r in rated) > 0.93 * len(rated)
    assert site_quality.rate_documents(odd, model, F.col("lang"), F.lit(None)).count() == len(ODD)
    assert site_quality.rate_documents(odd.limit(0), model, F.col("lang"), F.col("lang")).count() == 0


def test_sparse_sections_lean_on_their_site(spark):
    from pyspark.sql import functions as F

    groups = spark.createDataFrame([(1, 1.0), (1000, 100.0), (1000, 900.0)], "n long, good double")
    rates = [r.rate for r in site_quality.shrunk(groups, F.lit(0.5)).orderBy("n", "good").collect()]
    assert 0.5 < rates[0] < 0.9 and abs(rates[1] - 0.1) < 0.02 and abs(rates[2] - 0.9) < 0.02


def test_links_between_middle_texts_of_a_band_are_found(spark, monkeypatch):
    """Pairs of near copies that all share every band with texts unlike them."""
    monkeypatch.setattr(minhash, "band_keys", lambda found, bands=minhash.BANDS: np.tile(np.arange(bands), (len(found), 1)))
    texts = [" ".join(f"g{g}w{i}" for i in range(60)) + end for g in range(6) for end in ("", " more")]
    got = dict(minhash.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert got == {i: i - i % 2 for i in range(12)}


def test_a_large_group_of_half_alike_texts_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Texts that share a long passage, and with it every band, but are unlike otherwise; two are near copies."""
    from txnwatch.llm.tables import saved

    sizes = {}

    def counted(df, name):
        out = saved(df, name)
        sizes[name] = max(sizes.get(name, 0), out.count())
        return out

    monkeypatch.setattr(minhash, "saved", counted)
    monkeypatch.setattr(minhash, "band_keys", lambda found, bands=minhash.BANDS: np.tile(np.arange(bands), (len(found), 1)))
    passage = " ".join(f"s{i}" for i in range(70))
    texts = [f"{passage} " + " ".join(f"own{g}x{i}" for i in range(40)) for g in range(200)]
    texts.append(texts[100] + " more")
    got = dict(minhash.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert got == {i: i for i in range(200)} | {200: 100}
    assert sizes["minhash-pairs"] <= 3 * len(texts)


def test_fingerprints_take_little_text_at_once(spark, monkeypatch):
    taken, sizes = [], []
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, f, schema: taken.append(f))
    simhash.fingerprints(docs)
    monkeypatch.setattr(simhash, "text_fingerprints", lambda texts, length: sizes.append(texts.nbytes) or np.zeros(len(texts), np.uint64))
    n = 4000
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(range(n)), pa.array(["word " * 200] * n)], names=["key", "hash", "text"])
    assert sum(b.num_rows for b in taken[0]([batch])) == n
    assert max(sizes) < 1.1 * 2**20


def test_counts_of_all_shingles_take_little_memory(spark):
    every = F.transform(F.sequence(F.lit(0), F.lit(1023)), lambda i: F.shiftleft((F.col("id") * 1024 + i).cast("int"), 32 - minhash.RARITY_BITS))
    tracemalloc.start()
    try:
        often = minhash.texts_with(spark.range(1024).select(every.alias("shingles")))
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
    assert len(often) == 1 << minhash.RARITY_BITS and (often == 1).all()


def test_fingerprints_leave_no_intermediate_tables(spark, tmp_path):
    texts = [" ".join(f"w{i}" for i in range(g, g + 60)) for g in (0, 0, 1, 500)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    work = Path(checkpoint_root(spark).removeprefix("file:")) / "txnwatch"
    before = set(work.glob("*"))
    got = queries.edited_document_fingerprints(spark, str(tmp_path))
    assert {f.name.rsplit("-", 1)[0] for f in set(work.glob("*")) - before} == {"near-copies"}
    assert {r.doc_id: r.near_id for r in got.collect()} == {0: 0, 1: 0, 2: 0, 3: 3}
