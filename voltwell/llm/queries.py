"""The text operators applied to a folder of tables; each job takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell.llm import (clustering, decontaminate, exact_dedup, kneser_ney, language, licenses, line_dedup, packing, repeats, set_join,
                          toxicity, warc, whitening)
from voltwell.sources.tables import read_table


def _remainder(folds: int, id_col: str = "doc_id") -> Column:
    """The fold of a document: a checksum of its id, spread evenly whatever the ids are."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return set_join.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of four folds out of five; the fifth (``held_out``) measures them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    known = language.profiles(docs.where(~held_out))
    return language.identify(docs, known).withColumn("held_out", held_out)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records that are read back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), warc.archive_folder(spark))
    return warc.read_archives(archives).drop("html", "url")


def text_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of four folds out of five; the fifth (``held_out``) is new to it."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_remainder(5) == 1, F.lit(False))
    model = kneser_ney.train(docs.where(~held_out))
    return kneser_ney.score(docs, model).withColumn("held_out", held_out).withColumn("train_tokens", F.lit(int(model.tokens)).cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two folds of the labels out of three; the third is ``held_out``."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    terms, shares = toxicity.learn(docs, labels.where(~held_out))
    return toxicity.score(docs, terms, shares).withColumns({"held_out": held_out, "predicted": (F.col("score") >= 0.7).cast("int")})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of documents that other documents hold too."""
    return repeats.repeated_passages(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of the benchmark."""
    return decontaminate.benchmark_leaks(*(read_table(spark, folder, t) for t in ("documents", "benchmark")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 strongest components.  A deviation that is too large for a long is null."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def documents_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because at least ten documents hold them, and a digest of what stays."""
    kept = line_dedup.without_frequent_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster out of 16."""
    return clustering.cluster_vectors(read_table(spark, folder, "embeddings"))
