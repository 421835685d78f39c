"""The operators applied to whole tables of a folder.

Each function takes (spark, tables), where `tables` holds documents.parquet,
pages.parquet, benchmark.parquet and labels.parquet, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm import benchmark_leaks as leaks
from txnwatch.llm import clusters, divergence, language, licenses, main_text, minhash, personal_data, pieces, recurrent_lm, simhash, site_quality, token_files
from txnwatch.llm.tables import passing_tables, saved
from txnwatch.session import work_dir


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, else in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables, "documents"))


def token_id_files(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as binary token ids, read them back, and list where
    each document lies."""
    path = work_dir(spark, "token-ids")
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        token_files.write_token_runs(read(spark, tables, "documents"), path, f.read(), end_id=1)
    return token_files.read_token_runs(spark.read.schema(token_files.RUN_SCHEMA).parquet(path))


def edited_document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy of it, and
    near_id, the smallest id among the document's near copies and itself."""
    docs = read(spark, tables, "documents")
    with passing_tables(spark):
        near = saved(minhash.near_copies(docs).groupBy("doc_id").agg(F.min("near_id").alias("near_id")), "near-copies", lasting=True)
    return minhash.in_hex(minhash.edited_fingerprints(docs).join(near, "doc_id", "left"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by profiles of three quarters of them;
    held_out tells the rest."""
    docs = read(spark, tables, "documents")
    held_out = language.remainder("doc_id", 4) == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document repeats, copied or edited."""
    return leaks.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def sentence_pieces(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, decoded again as a check."""
    with open(model or tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return pieces.encode_and_restore(read(spark, tables, "documents"), f.read())


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The recurrent language model's log10 probability of every document,
    learned from six sevenths of them; held_out tells the rest."""
    docs = read(spark, tables, "documents")
    held_out = language.remainder("doc_id", 7) == 2
    return recurrent_lm.score_documents(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read(spark, tables, "pages"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, from its text and its source.  Good
    documents are labelled of quality and not toxic.  A source is a site; its
    documents in one language are a section."""
    docs, good = read(spark, tables, "documents"), F.expr("quality = 1 and toxic = 0")
    classifier = site_quality.train(docs, read(spark, tables, "labels"), good)
    return site_quality.rate_documents(docs, classifier, F.col("source"), F.col("lang"))


def private_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document has personal data."""
    return personal_data.find(read(spark, tables, "documents"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding of 64 finite components."""
    return clusters.cluster(read(spark, tables, "embeddings"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices of every document."""
    return licenses.summarize(licenses.find_notices(read(spark, tables, "documents")))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return divergence.divergence(read(spark, tables, "documents"))
