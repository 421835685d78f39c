"""Prepare the documents table for language-model training.

Five stages, each an operator of txnwatch.llm: keep documents whose language is
known, keep one of each group of near-duplicates, drop those that repeat
benchmark items, mask personal data, and encode the rest into piece ids.
Every stage works on all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm import benchmark_leaks, language, personal_data, pieces, simhash
from txnwatch.llm.queries import read, tokenizer_file
from txnwatch.llm.tables import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a letter, or unlike every labelled language, go."""
    return language.in_known_languages(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each near-duplicate group, the document of the smallest id stays."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat a benchmark item, copied or edited, go."""
    return benchmark_leaks.without_leaks(docs, read(spark, tables, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Personal data in texts gives way to its kind; n_chars follows."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The piece ids of each document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        return pieces.encode_and_restore(docs, model.read())


STAGES = [
    ("known languages", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over documents.parquet of the folder `tables`, each written
    to the session's shared work folder and read again by the next."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
