"""Mixing sources to target weights by repeating and thinning their documents.

Words are counted per source, each source gets a target, and every document is
emitted ``floor(rate)`` times plus once more with a probability equal to the
fraction of ``rate = target / source size``. The extra copy is decided by a
hash of the document, so reruns agree and no state is shared.

A source of few or very unequal documents can miss its target by chance. The
draws of several seeds are therefore summed up in one pass, and each source
uses the seed that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.llm.text import WORD
from clickwatch.session import run_dir

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
# The mix has SHARE times the words of the input; no source is repeated more than MOST times.
SHARE = 1.5
MOST = 2.0
SEEDS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` of every document.

    Sources are ordered by code point, a null source last. Targets are in
    proportion to the weights but stop at ``most`` times the source's size;
    what that frees is shared among the others by weight until none is above.
    The table has one row per source and is written to the shared folder, so
    that later joins know its true size.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    path = run_dir(spark, "source-sizes")
    totals.withColumn("weight", weight).write.parquet(path)
    sources = spark.read.parquet(path)
    most_words = most * F.col("source_size")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level != before:
        full = most_words <= F.lit(level) * F.col("weight")
        fixed, free = sources.agg(F.coalesce(F.sum(F.when(full, most_words)), F.lit(0.0)),
                                  F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        before, level = level, max(level, (wanted - fixed) / free) if free else level
    return sources.select("source", "source_size",
                          F.least(most_words, F.lit(level) * F.col("weight")).alias("target"))


def _copies(rate: Column, seed: Column, key: Column) -> Column:
    """How often a document is taken at ``rate``; the hash ``key`` tells documents apart."""
    # 52 bits of the hash as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 12) / F.lit(float(1 << 52))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _with_plan(docs: DataFrame, seed: int, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``docs`` with one more column ``mix_plan``, so that no column of the input can clash."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "text")
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "document-sizes")
    docs.select("source", size.alias("size"), key.alias("key")).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes, weights, share, most)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = targets.withColumn("rate", rate)
    seeds = range(seed, seed + SEEDS)
    missed = [F.struct(F.abs(F.sum(F.col("size") * _copies(F.col("rate"), F.lit(s), F.col("key"))) - F.first("target")).alias("by"),
                       F.lit(s).alias("seed")) for s in seeds]
    drawn = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .groupBy("source").agg(F.least(*missed)["seed"].alias("seed")))
    targets = (targets.join(drawn.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .select(F.struct("source", "source_size", "target", "rate", "seed").alias("mix_target")))
    plan = F.struct(size.alias("size"), "mix_target.source_size", "mix_target.target",
                    _copies(F.col("mix_target.rate"), F.col("mix_target.seed"), key).alias("copies"))
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("mix_target.source")))
            .withColumn("mix_plan", plan).drop("mix_target"))


def planned_copies(docs: DataFrame, seed: int = 17, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``doc_id, size, source_size, target, copies``: how often the mix takes each document.

    A null text has no words. Documents without words are planned like any
    other of their source; of a source without words none is taken.
    """
    planned = _with_plan(docs.select("doc_id", "source", "text"), seed, weights, share, most)
    return planned.select("doc_id", "mix_plan.*")


def mix(docs: DataFrame, seed: int = 17, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        most: float = MOST) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as planned."""
    planned = _with_plan(docs, seed, weights, share, most)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix_plan.copies"))).alias("mix_copy")
    return planned.select("*", copies).drop("mix_plan", "mix_copy")
