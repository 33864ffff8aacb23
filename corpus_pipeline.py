"""From raw documents to encoded training text, in five stages.

Each stage gets the rows that the one before it kept, written as Parquet and
read again. The first four return documents with all their columns; the last
returns them as vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm import exact_copies, language, mixing, near_copies, segmentation
from clickwatch.session import run_dir
from clickwatch.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter or a known n-gram go."""
    filters = language.fit_language_filters(docs)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    told = language.identify_languages(docs.select(others, "text"), filters, keep_text=True)
    columns = [F.col("text" if c == "text" else f"document.{c}") for c in docs.columns]
    return told.filter("lang_pred != 'und' AND score > 0").select(*columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents as vocabulary pieces."""
    return segmentation.segment_texts(docs.select("doc_id", "lang", "source", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    base = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
