"""Publishing repaired dead letters: each replay is written once, however often it is started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.times import epoch_text_to_seconds, last_header_text
from clickwatch.sources.batch_log import BatchLog
from clickwatch.sources.topics import routed_to_records

POSITION = ("source_file", "line_no", "first_reason")


def publish_repaired(repaired: DataFrame, root: str, replay: int) -> bool:
    """Append saved events to the topic records under ``root`` and the rest to its dead letters.

    ``replay`` numbers the replays from 0. One that was published before is
    left as it is, and the result is then False.
    """
    log = BatchLog(repaired.sparkSession, root)
    if log.committed(replay):
        return False
    repaired = repaired.persist()
    try:
        saved = routed_to_records(repaired.filter("reject_reason IS NULL"), {c: F.col(c) for c in POSITION})
        dead = repaired.filter("reject_reason IS NOT NULL").select(*POSITION, "reject_reason", "raw")
        return log.write(replay, {"records": saved, "dead_letters": dead}, partition_by={"records": ["topic"]})
    finally:
        repaired.unpersist()


def read_replayed(spark: SparkSession, root: str) -> DataFrame:
    """What became of each dead letter: its topic with ip, time and body, or the reason that remains."""
    log = BatchLog(spark, root)
    text = {c: last_header_text(F.col("headers"), c) for c in (*POSITION, "timestamp")}
    saved = log.read("records", schema=RECORDS).select(
        text["source_file"].alias("source_file"), text["line_no"].cast("bigint").alias("line_no"),
        text["first_reason"].alias("first_reason"), F.lit(None).cast("string").alias("reject_reason"), "topic",
        F.col("key").alias("ip"), epoch_text_to_seconds(text["timestamp"]).alias("event_time"), F.col("value").alias("body"))
    dead = log.read("dead_letters", schema=DEAD_LETTERS).select(*POSITION, "reject_reason", F.lit("nonvalid").alias("topic"))
    return saved.unionByName(dead, allowMissingColumns=True)


# Given to the reader, so that a replay that saved everything or nothing can be read too.
_WRITTEN = "batch_id bigint, attempt string"
RECORDS = f"key string, value string, headers array<struct<key: string, value: binary>>, topic string, {_WRITTEN}"
DEAD_LETTERS = f"source_file string, line_no bigint, first_reason string, reject_reason string, raw string, {_WRITTEN}"
