"""Visits: stretches of an address's clicks and views without a long pause, found as events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwatch.sources.batch_log import BatchLog
from clickwatch.streaming.detect import settings_for_start

VISIT_COLUMNS = ("ip", "visit_start", "visit_end", "clicks", "views", "n_categories")


def visit_stream(events: DataFrame, pause_s: int, lateness_s: int) -> DataFrame:
    """Closed visits of a stream of detection events.

    A visit ends when its ip is silent for ``pause_s`` seconds. It is given out
    once, when the watermark, ``lateness_s`` behind the latest event, has
    passed that pause; until then a late event may still join two visits.
    """
    # Sessions also join at exactly their gap, where a new visit has to begin. Events have whole seconds.
    gap = f"{pause_s * 1000 - 500} milliseconds"
    timed = (events.withColumn("at", F.timestamp_seconds("event_time")).withWatermark("at", f"{int(lateness_s)} seconds"))
    return timed.groupBy(F.session_window("at", gap).alias("visit"), "ip").agg(
        F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"), F.sum("click").alias("clicks"),
        F.sum("view").alias("views"), F.size(F.collect_set("category_id")).cast("bigint").alias("n_categories")
    ).select(*VISIT_COLUMNS)


def start_visits(events: DataFrame, out: str, checkpoint: str, pause_s: int = 600, lateness_s: int = 60,
                 trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start writing closed visits to ``out``, each once, also across restarts. Read them with :func:`read_visits`.

    The visits of a busy address are joined within each task before the
    shuffle, so that it sends one row per visit and task.
    """
    spark = events.sparkSession
    log = BatchLog(spark, out)
    early_joins = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(early_joins)
    spark.conf.set(early_joins, "true")
    try:
        with settings_for_start(spark, partitions):
            return (visit_stream(events, pause_s, lateness_s).writeStream.outputMode("append")
                    .foreachBatch(lambda batch, batch_id: log.write(batch_id, {"visits": batch}) and None)
                    .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    finally:
        spark.conf.set(early_joins, before)


def read_visits(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out).read("visits").select(*VISIT_COLUMNS)
