"""Append-only outputs with exactly-once micro-batches.

A streaming job may run a micro-batch again after a failure. Each batch
therefore writes its rows into a fresh ``batch_id=N/attempt=A`` folder and
then records ``(N, A)`` in a small commit log. Readers keep only committed
attempts, and a batch that is already committed is not written again, so a
replay changes nothing and no earlier output is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


class BatchLog:
    """A folder of named outputs written once per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: int | None = None

    def _commit_path(self) -> str:
        return f"{self.root}/{COMMITS}"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self._commit_path())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], "batch_id bigint, attempt string")
            raise

    def last_committed(self) -> int:
        """Greatest committed batch id (-1 when none), read once and then tracked."""
        if self._last is None:
            top = self.commits().agg(F.max("batch_id")).first()[0]
            self._last = -1 if top is None else int(top)
        return self._last

    def committed(self, batch_id: int) -> bool:
        """Micro-batches commit in increasing id order, so a batch is done when its id is not above the last."""
        return batch_id <= self.last_committed()

    def put(self, batch_id: int, attempt: str, name: str, df: DataFrame, fmt: str = "parquet",
            partition_by: list[str] | None = None) -> str:
        """Write one output of an attempt, which no reader sees before it is committed; returns its folder."""
        folder = self.folder(name, batch_id, attempt)
        writer = df.write.mode("append").format(fmt)
        (writer.partitionBy(*partition_by) if partition_by else writer).save(folder)
        return folder

    def folder(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"

    def commit(self, batch_id: int, attempt: str) -> None:
        (self.spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
         .write.mode("append").parquet(self._commit_path()))
        self._last = max(self.last_committed(), int(batch_id))

    def write(self, batch_id: int, outputs: dict[str, DataFrame],
              formats: dict[str, str] | None = None,
              partition_by: dict[str, list[str]] | None = None) -> bool:
        """Write every output of one batch, then commit it; False when already committed."""
        if self.committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        for name, df in outputs.items():
            self.put(batch_id, attempt, name, df, (formats or {}).get(name, "parquet"), (partition_by or {}).get(name))
        self.commit(batch_id, attempt)
        return True

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """The rows of one output of one committed batch, whose folder alone is read."""
        attempt = self.commits().filter(F.col("batch_id") == batch_id).first()["attempt"]
        return self.spark.read.parquet(self.folder(name, batch_id, attempt))

    def read(self, name: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
        """Committed rows of one output, with their ``batch_id``."""
        reader = self.spark.read.format(fmt)
        if schema:
            reader = reader.schema(schema)
        data = reader.option("basePath", f"{self.root}/{name}").load(f"{self.root}/{name}")
        return data.join(self.commits(), ["batch_id", "attempt"], "left_semi").drop("attempt")

    def read_last(self, name: str) -> DataFrame:
        """The rows of the last committed batch alone, for an output that each batch replaces as a whole."""
        batch_id = self.commits().agg(F.max("batch_id")).first()[0]
        return self.read(name).filter(F.col("batch_id") == batch_id).drop("batch_id")
