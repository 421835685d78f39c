"""Personal data in texts, by fixed forms and by learned contexts.

Addresses, card and phone numbers are found by their form.  They and long
hexadecimal keys are the seeds of a search for identifiers of unknown form.  The words around seeds are
patterns; a pattern is trusted as far as what stands in it is known to be
personal data.  Identifiers in trusted patterns become known in turn, and lend
trust to the other patterns they stand in, for a few rounds.

Everything here is made of Spark's own expressions, so no Python runs on
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import saved

# Kinds in the order of results, and their forms.  Quantifiers are possessive
# where giving back can't help, and a match starts where a run of its first
# characters does or where the last match ended, so the time for a text grows
# with its length only.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without this character has no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
# Words of letters, digits and joining marks with six digits or more.
IDENTIFIER = r"(?<![A-Za-z0-9._/-])(?=(?:[A-Za-z._/-]*+[0-9]){6})[A-Za-z0-9._/-]++"
DISCOVERED = "id"
# Long hexadecimal words are keys more often than not.  They are seeds too, but
# count as found only in a trusted pattern, as a file's checksum looks the same.
KEY_SEED = "^[0-9A-Fa-f]{32,}$"

ROUNDS = 3
# A pattern needs so many known identifiers, and such a part of all in it.
MIN_KNOWN = 5
MIN_TRUST = 0.8

DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
LUHN = f"""aggregate(sequence(1, length({DIGITS})), 0, (sum, i) -> sum +
    if(i % 2 = 1, int(substr({DIGITS}, -i, 1)), int(substr('0246813579', int(substr({DIGITS}, -i, 1)) + 1, 1)))) % 10 = 0"""
VALID = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), part -> part rlike '^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$')",
    "card": f"length({DIGITS}) between 13 and 19 and {LUHN}",
    "phone": f"length({DIGITS}) between 9 and 15",
    DISCOVERED: "true",
}

NO_SPANS = "cast(array() as array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>)"
# Matches that are placed at once; the spans of a text are joined from such
# groups, since an array that grows one by one is copied each time.
PLACED_AT_ONCE = 512
# Where the matches lie: each follows the text before it, which `split` gives.
# Only whole words make a pattern: the last two before the match, those on both
# sides, and a label before = or a colon.
SPANS = f"""
flatten(aggregate(
    sequence(0, size(found_{{kind}}) - 1, {PLACED_AT_ONCE}),
    named_struct('at', 0, 'spans', cast(array() as array<array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>>)),
    (all, first) -> transform(array(aggregate(
        transform(slice(found_{{kind}}, first + 1, {PLACED_AT_ONCE}), (value, i) -> named_struct(
            'value', value, 'gap', length(gaps_{{kind}}[first + i]),
            'before', right(concat(' ', lower(right(gaps_{{kind}}[first + i], 81))), 81), 'after', left(concat(lower(left(gaps_{{kind}}[first + i + 1], 81)), ' '), 81))),
        named_struct('at', all.at, 'spans', {NO_SPANS}),
        (acc, x) -> named_struct(
            'at', acc.at + x.gap + length(x.value),
            'spans', concat(acc.spans, array(named_struct(
                'kind', '{{kind}}', 'start', acc.at + x.gap, 'end', acc.at + x.gap + length(x.value), 'value', x.value,
                'patterns', array(
                    concat(regexp_extract(x.before, ' ([^ ]+ +[^ ]+) *$', 1), ' _'),
                    concat(regexp_extract(x.before, ' ([^ ]+) *$', 1), ' _ ', regexp_extract(x.after, '^ *([^ ]+) ', 1)),
                    concat(regexp_extract(x.before, ' [^ ]*?([a-z][a-z_-]*)["\\\']? *[=:] *["\\\']?$', 1), ' = _')
                )))))
        )), group -> named_struct('at', group.at, 'spans', concat(all.spans, array(group.spans))))[0],
    all -> all.spans
))
"""


def with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add `_base` (spans of the fixed forms) and `_other` (identifiers that
    overlap none of them) to the rows."""
    forms = FORMS | {DISCOVERED: IDENTIFIER}
    content = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    found = {f"found_{k}": F.when(F.contains(content, F.lit(NEEDS.get(k, ""))), F.regexp_extract_all(content, F.lit(form), F.lit(0))).otherwise(none) for k, form in forms.items()}
    gaps = {f"gaps_{k}": F.when(F.size(f"found_{k}") > 0, F.split(content, form, -1)).otherwise(none) for k, form in forms.items()}
    spans = {f"spans_{k}": F.expr(f"if(size(found_{k}) = 0, null, filter({SPANS.format(kind=k)}, s -> {VALID[k]}))") for k in forms}
    base = F.expr("concat(" + ", ".join(f"coalesce(spans_{k}, {NO_SPANS})" for k in FORMS) + ")")
    other = F.expr(f"filter(coalesce(spans_{DISCOVERED}, {NO_SPANS}), s -> not exists(_base, b -> b.start < s.end and s.start < b.end))")
    rows = docs.withColumns(found).withColumns(gaps).withColumns(spans).withColumn("_base", base).withColumn("_other", other)
    return rows.drop(*found, *gaps, *spans)


def discover(spans: DataFrame) -> DataFrame:
    """The identifiers (value) of unknown form that learned patterns point to.

    spans: _base and _other of all documents."""
    own = lambda c, fixed: spans.select(F.explode(c).alias("s")).select("s.value", F.explode("s.patterns").alias("pattern"), F.lit(fixed).alias("fixed"))
    # A pattern needs a word before the identifier.
    pairs = own("_base", True).union(own("_other", False)).where("pattern not like ' %'").groupBy("value", "pattern").agg(F.max("fixed").alias("fixed"))
    known = (F.col("fixed") | F.col("value").rlike(KEY_SEED)).cast("double")
    graph = saved(pairs.withColumn("known", known), "identifiers")
    scores = None
    for _ in range(ROUNDS):
        scored = graph if scores is None else graph.join(scores, "value", "left").withColumn("known", F.greatest("known", F.coalesce("score", F.lit(0.0)))).drop("score")
        patterns = scored.groupBy("pattern").agg(F.sum("known").alias("sum"), F.count("*").alias("n")).where(F.col("sum") >= MIN_KNOWN)
        trusted = patterns.select("pattern", (F.col("sum") / (F.col("n") + 1)).alias("trust")).where(F.col("trust") >= MIN_TRUST)
        scores = graph.where("not fixed").join(trusted, "pattern").groupBy("value").agg(F.max("trust").alias("score"))
    return scores.select("value")


def row_key(key: Column, text: Column) -> list[Column]:
    """What tells rows apart even if ids are repeated."""
    return [F.coalesce(key.cast("string"), F.lit("")).alias("_id"), F.xxhash64(text).alias("_hash")]


def discovered_spans(rows: DataFrame) -> DataFrame:
    """_id, _hash and the discovered spans (_more) of each document with any."""
    others = rows.select("_id", "_hash", F.explode("_other").alias("s"))
    found = others.join(discover(rows).withColumnRenamed("value", "_value"), F.col("s.value") == F.col("_value"))
    return found.groupBy("_id", "_hash").agg(F.collect_set(F.struct("s.kind", "s.start", "s.end")).alias("_more"))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data of every document.

    Returns doc_id; n_email, n_ip, n_card, n_phone and n_id, the number of spans
    by kind; base_sha256, the SHA-256 of the spans of the fixed forms; and
    spans, all of them, as kind:start:end in code points, end exclusive, comma
    between.  They are in order of kind, then start.  A null text is empty.
    Repeated rows stay."""
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    each = saved(with_spans(rows, "text").select("doc_id", *row_key(F.col("doc_id"), F.col("text")), "_base", "_other"), "spans")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    more = "array_sort(coalesce(_more, array()), (a, b) -> a.start - b.start)"
    counts = [F.expr(f"cast(size(filter(_base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in FORMS]
    return each.join(discovered_spans(each), ["_id", "_hash"], "left").select(
        "doc_id", *counts, F.expr("cast(coalesce(size(_more), 0) as long)").alias(f"n_{DISCOVERED}"),
        F.sha2(F.expr(listed.format("_base")).cast("binary"), 256).alias("base_sha256"),
        F.expr(f"concat_ws(',', nullif({listed.format('_base')}, ''), nullif({listed.format(more)}, ''))").alias("spans"),
    )


def masked(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, with every span of personal data
    in the text replaced by its kind, as in <email>.  Other texts are as they were."""
    rows = with_spans(docs.withColumns(dict(zip(("_id", "_hash"), row_key(F.col(key), F.col(text))))), text)
    spans = saved(rows.select("_id", "_hash", "_base", "_other").where("size(_base) + size(_other) > 0"), "spans")
    base = spans.select("_id", "_hash", F.expr("transform(_base, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end))").alias("_more"))
    every = discovered_spans(spans).union(base).where("size(_more) > 0").groupBy("_id", "_hash").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_more"))), lambda a, b: a["start"] - b["start"]).alias("_spans"))
    rebuilt = f"""aggregate(_spans, named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (acc, s) -> if(s.end <= acc.at, acc, named_struct('at', s.end, 'parts',
            if(s.start < acc.at, acc.parts, concat(acc.parts, array(substr(`{text}`, acc.at + 1, s.start - acc.at), concat('<', s.kind, '>')))))),
        acc -> concat(array_join(acc.parts, ''), substr(`{text}`, acc.at + 1)))"""
    keyed = docs.withColumns(dict(zip(("_id", "_hash"), row_key(F.col(key), F.col(text)))))
    return keyed.join(every, ["_id", "_hash"], "left").withColumn(text, F.expr(f"if(_spans is null, `{text}`, {rebuilt})")).select(*docs.columns)
