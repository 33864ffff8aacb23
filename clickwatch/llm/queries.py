"""The corpus operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm import (exact_copies, fingerprints, language, language_model, licenses, mixing, near_copies,
                            page_text, repeats, segmentation, toxicity)
from clickwatch.llm.text import remainder
from clickwatch.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of each other, and which one of each group stays."""
    return exact_copies.copy_groups(_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document and its worst sentence, learned from three quarters of the labels."""
    docs = _documents(spark, data_dir).withColumn("held_out", remainder(F.col("doc_id"), 4) == 2)
    labelled = docs.filter("NOT held_out").join(_table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.fit_sentence_scorer(labelled))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, and the target of its source."""
    planned = mixing.planned_copies(_table(spark, data_dir, "documents"))
    return planned.withColumn("taken", F.col("size") * F.col("copies")).drop("copies")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_components(_documents(spark, data_dir))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a language model of four fifths of them."""
    docs = _documents(spark, data_dir).withColumn("held_out", remainder(F.col("doc_id"), 5) == 1)
    return language_model.score_texts(docs, docs.filter("NOT held_out"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_text.extract_main_text(_table(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of edited versions and of the next document."""
    return fingerprints.compare_with_edits(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", remainder(F.col("doc_id"), 4) == 2)
    filters = language.fit_language_filters(docs.filter("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), filters)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_documents(spark, data_dir))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, with its best segmentations and whether decoding restores it."""
    return segmentation.segment_texts(_documents(spark, data_dir))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    spans = F.col("removed")
    return repeats.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
