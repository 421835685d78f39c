"""License notices in texts, by voting of offset diagonals.

Every pair of neighbouring words in a text is joined with the places it has in
the templates.  The difference of both places is a diagonal: a copied notice has
all its votes on one.  An inserted or missing word moves the rest of a notice to
a neighbouring diagonal, so near ones are merged before the votes are judged.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Names and characteristic passages of well-known licenses, of 65 words at most.
NOTICES = [
    ("mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "mit"),
    ("apache license", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("bsd license", "bsd"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("mozilla public license", "mpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nd", "cc-by-nd"),
    ("creative commons attribution", "cc-by"),
    ("to the extent possible under law the author has waived all copyright and related or neighboring rights", "cc0"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]


def word_list(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; null counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def word_pairs(words: str) -> Column:
    """Each word of the array column with the one after it."""
    return F.arrays_zip(F.col(words).alias("one"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("two"))


def templates(like: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """pair (hash), template, place and pairs (how many the template has) of every
    word pair of the phrases and notices: a fixed, small table.  The pair 0 stands
    for a text as a whole, as template -1."""
    texts = [(i, text, len(text.split()) - 1) for i, (text, _) in enumerate([*PHRASES.items(), *notices])]
    if any(not 1 <= n <= 64 for _, _, n in texts):
        raise ValueError("a template has 2 to 65 words")
    rows = like.sparkSession.createDataFrame(texts, "template int, text string, pairs int").withColumn("w", word_list(F.col("text")))
    placed = rows.select("template", "pairs", F.posexplode(word_pairs("w")).alias("place", "x")).where("place < pairs")
    known = placed.select(F.xxhash64("x.one", "x.two").alias("pair"), "template", "place", "pairs")
    return known.union(like.sparkSession.createDataFrame([(0, -1, 0, 0)], "pair long, template int, place int, pairs int"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, key: str = "doc_id", text: str = "text", min_share: float = 0.75, near: int = 4) -> DataFrame:
    """doc_id, n_words and finds of every document.

    finds: in order of their start, the label, whether it is one of PHRASES, the
    first and last word (from 0) and the share of the template's word pairs that
    voted for it.  A phrase needs all of them on one diagonal.  A notice (text and
    label) needs min_share of them, on one diagonal or on several of which each
    lies at most `near` words from the next (a quarter of a short notice), in a
    span at most half longer than the notice.  Diagonals with under an eighth of a
    notice's pairs don't vote.  A null or empty text has no words and no finds.
    Repeated rows give repeated rows."""
    own = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("hash"), word_list(F.col(text)).alias("w"))
    placed = own.select("doc_id", "hash", F.size("w").alias("n_words"), F.posexplode_outer(word_pairs("w")).alias("at", "x"))
    # A text's last word has none after it, so its place is taken by the text itself.
    last = F.coalesce(F.col("at") + 1 >= F.col("n_words"), F.lit(True))
    pairs = placed.select("doc_id", "hash", F.when(last, F.col("n_words")).otherwise(F.col("at")).alias("at"), F.when(last, F.lit(0)).otherwise(F.xxhash64("x.one", "x.two")).alias("pair"))
    joined = pairs.join(F.broadcast(templates(docs, notices)), "pair")
    votes = joined.groupBy("doc_id", "hash", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("hit"), F.min("place").alias("first"), F.max("place").alias("last"), F.max("pairs").alias("pairs"), F.count("*").alias("copies")
    )
    phrase = F.col("template") < len(PHRASES)
    votes = votes.where(F.when(phrase, F.bit_count("hit") == F.col("pairs")).otherwise(F.bit_count("hit") * 8 >= F.col("pairs")) | (F.col("template") < 0))

    # One run for each group of neighbouring diagonals.
    order = Window.partitionBy("doc_id", "hash").orderBy("template", "diagonal")
    reach = F.when(phrase, F.lit(0)).otherwise(F.least(F.lit(near), F.floor(F.col("pairs") / 4)))
    apart = (F.lag("template").over(order) != F.col("template")) | (F.col("diagonal") - F.lag("diagonal").over(order) > reach)
    runs = votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("long")).withColumn("run", F.sum("new").over(order))
    spans = runs.groupBy("doc_id", "hash", "run").agg(
        F.first("template").alias("template"), F.bit_or("hit").alias("hit"), F.max("pairs").alias("pairs"), F.max("copies").alias("copies"),
        F.min(F.col("diagonal") + F.col("first")).alias("start"), F.max(F.col("diagonal") + F.col("last") + 1).alias("end"), F.max("diagonal").alias("n_words"),
    )
    share = F.bit_count("hit") / F.col("pairs")
    whole, fits = F.col("template") < 0, F.col("end") - F.col("start") <= 1.5 * (F.col("pairs") + 1)
    labels = F.array(*[F.lit(x) for x in (*PHRASES.values(), *(label for _, label in notices))])
    find = F.struct("start", "end", F.get(labels, F.col("template")).alias("label"), phrase.alias("base"), share.alias("share"))
    found = spans.groupBy("doc_id", "hash").agg(
        F.max(F.when(whole, F.col("n_words"))).cast("long").alias("n_words"), F.max(F.when(whole, F.col("copies"))).alias("copies"),
        F.sort_array(F.collect_list(F.when(~whole & fits & (share >= min_share), find))).alias("finds"),
    )
    return found.withColumn("copy", F.explode(F.expr("sequence(1L, copies)"))).select("doc_id", "n_words", "finds")


def summarize(found: DataFrame) -> DataFrame:
    """The finds of every document in plain columns: doc_id, n_words, n_base (places
    of phrases), first_word and last_word (where the first and the last of them
    begin, else null), base_labels, labels (distinct, sorted, comma between) and
    score (the largest share of a template that was found)."""
    base = F.filter("finds", lambda x: x["base"])
    names = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")
    starts = F.transform(base, lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("finds")).alias("labels"), F.coalesce(F.array_max(F.transform("finds", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
