"""Queries over the result-table write logs: live tables, expiry, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.operators import results as res
from clickwatch.operators.history import table_history
from clickwatch.operators.records import topic_events
from clickwatch.session import run_dir
from clickwatch.sources.batch_log import BatchLog
from clickwatch.sources.tables import read_table

# Reading time of the live tables (2026-03-02 02:00:00 UTC) and an hour earlier.
AS_OF = 1772416800
HOUR_EARLIER = 1772413200
TTL_S = 600


def _writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "result_writes")


def expire_rows(spark: SparkSession, base_dir: str, as_of: int = AS_OF, ttl_s: int = TTL_S) -> DataFrame:
    """Writes of both tables still live at ``as_of``."""
    return res.expire_rows(_writes(spark, base_dir), as_of, ttl_s)


def upsert_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest ratio per namespace and ip, without expiry."""
    return res.upsert_ctr(_writes(spark, base_dir))


def upsert_bots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per flagged namespace and ip, without expiry."""
    return res.upsert_bots(_writes(spark, base_dir))


def live_bot_table(spark: SparkSession, base_dir: str, as_of: int = AS_OF, ttl_s: int = TTL_S) -> DataFrame:
    """The bot table as read at ``as_of``."""
    return res.live_bots(_writes(spark, base_dir), as_of, ttl_s)


def live_ctr_table(spark: SparkSession, base_dir: str, as_of: int = AS_OF, ttl_s: int = TTL_S) -> DataFrame:
    """The ratio table as read at ``as_of``."""
    return res.live_ctr(_writes(spark, base_dir), as_of, ttl_s).select(
        "namespace", "ip", "ctr", "window_end", "expires_at")


def live_bots_by_write_time(spark: SparkSession, base_dir: str, as_of: int = AS_OF,
                            ttl_s: int = TTL_S) -> DataFrame:
    """Bot rows expiring ten minutes after they were written."""
    return res.live_bots_by_write_time(_writes(spark, base_dir), as_of, ttl_s)


def bot_list_changes(spark: SparkSession, base_dir: str, t1: int = HOUR_EARLIER, t2: int = AS_OF,
                     ttl_s: int = TTL_S) -> DataFrame:
    """Ips added to or removed from the live bot list between two times."""
    return res.bot_list_changes(_writes(spark, base_dir), t1, t2, ttl_s)


def namespace_reconciliation(spark: SparkSession, base_dir: str, as_of: int = AS_OF,
                             ttl_s: int = TTL_S) -> DataFrame:
    """Where the two jobs' live tables disagree."""
    return res.namespace_reconciliation(_writes(spark, base_dir), as_of, ttl_s)


def store_write_lag(spark: SparkSession, base_dir: str, late_s: int = 30) -> DataFrame:
    """How late result writes reach the store, per namespace, table and hour."""
    return res.store_write_lag(_writes(spark, base_dir), late_s)


def result_table_history(spark: SparkSession, base_dir: str, ttl_s: int = TTL_S) -> DataFrame:
    """From when to when each row of the ratio and bot tables was there to read, and with which ratio."""
    return table_history(_writes(spark, base_dir), ttl_s)


def events_blocked_by_bot_table(spark: SparkSession, base_dir: str, namespace: str = "dstream",
                                ttl_s: int = TTL_S) -> DataFrame:
    """Every click and view, and whether an ad server that reads the bot table would have turned it away."""
    events = topic_events(read_table(spark, base_dir, "topic_records"), keep=("topic", "partition", "offset"))
    writes = _writes(spark, base_dir).filter(F.col("namespace") == namespace)
    return res.blocked_events(events, writes, ttl_s).select(
        "topic", "partition", "offset", "ip", "event_time", "blocked", "last_written_at")


def compact_result_log(spark: SparkSession, base_dir: str, cutoff: int = AS_OF, ttl_s: int = TTL_S) -> DataFrame:
    """The stored log of both result tables, replaced by its compacted form and read back.

    Both forms are versions of one stored log. The new one is committed as a
    whole: a reader sees the log of before or of after.
    """
    log = BatchLog(spark, run_dir(spark, "result-log"))
    writes = _writes(spark, base_dir)

    def store(version: int, rows: DataFrame) -> None:
        log.write(version, {"writes": rows.withColumnRenamed("batch_id", "stream_batch")})

    def stored() -> DataFrame:
        return log.read_last("writes").withColumnRenamed("stream_batch", "batch_id").select(*writes.columns)

    store(0, writes)
    store(1, res.compact_writes(stored(), cutoff, ttl_s))
    return stored()
