"""Stored bot verdicts that can be corrected.

Flagged windows are stored by the hour of their end. A correction writes the
hours that it changes as a new version and leaves all others as they are; a
commit makes all new versions valid at once. A reader takes the latest version
of each hour, so it sees the verdicts before or after a correction, never a
mixture, and no file is changed or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.functions.times import floor_to
from clickwatch.operators.detection import VERDICT_COLUMNS
from clickwatch.sources.batch_log import BatchLog

WINDOWS = ("ip string, window_start bigint, window_end bigint, clicks bigint, views bigint, n_events bigint, "
           "n_categories bigint, ctr double, first_rule string")


class StoredVerdicts:
    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root)

    def read(self) -> DataFrame:
        """The flagged windows that are valid now."""
        return self._read().select(*VERDICT_COLUMNS)

    def _read(self) -> DataFrame:
        # One row for each hour and its versions.
        versions = self.log.read("hours").groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
        windows = self.log.read("windows", schema=f"{WINDOWS}, hour bigint, batch_id bigint, attempt string")
        return windows.join(versions, ["hour", "batch_id"], "left_semi")

    @staticmethod
    def _by_hour(windows: DataFrame) -> DataFrame:
        return windows.select(*VERDICT_COLUMNS, floor_to(F.col("window_end"), 3600).alias("hour"))

    def _write(self, windows: DataFrame, hours: DataFrame) -> None:
        self.log.write(self.log.last_committed() + 1, {"windows": windows, "hours": hours}, partition_by={"windows": ["hour"]})

    def store(self, flagged: DataFrame) -> None:
        """Store the flagged windows of a first detection."""
        rows = self._by_hour(flagged)
        self._write(rows, rows.select("hour").distinct())

    def correct(self, windows: DataFrame) -> int:
        """Replace the verdicts of ``windows``, flagged or not by their ``first_rule``; returns the number of hours rewritten."""
        stored, judged = self._read().select(*VERDICT_COLUMNS, "hour"), self._by_hour(windows)
        key, flagged = ["ip", "window_end"], judged.filter("first_rule IS NOT NULL")
        before = stored.join(judged.select(*key), key, "left_semi").select(*flagged.columns)
        changed = before.exceptAll(flagged).unionByName(flagged.exceptAll(before)).select("hour").distinct()
        hours = [r["hour"] for r in changed.collect()]
        if hours:
            others = stored.join(judged.select(*key), key, "left_anti").select(*flagged.columns)
            spark = self.log.spark
            self._write(others.unionByName(flagged).filter(F.col("hour").isin(hours)),
                        spark.createDataFrame([(h,) for h in hours], "hour bigint"))
        return len(hours)
