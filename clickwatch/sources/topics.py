"""Topic sources and sinks: a Kafka cluster, or parquet folders of the same records.

A topic record is ``topic, partition, offset, key, value, timestamp,
timestamp_type, headers``. The parquet layout stores one folder per topic
(``topic=clicks``), so reading one topic prunes the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwatch.functions.times import epoch_seconds_utc
from clickwatch.operators.records import decode_records
from clickwatch.session import folders_written_unsorted

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])
TOPICS = ("clicks", "views")


def kafka_options(bootstrap_servers: str, topics: Iterable[str] = TOPICS, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None, options: dict | None = None) -> dict[str, str]:
    """Reader options of a topic subscription; ``options`` win over the others."""
    found = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics), "includeHeaders": "true",
             "startingOffsets": starting_offsets}
    if max_offsets_per_trigger is not None:
        found["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return found | (options or {})


def kafka_topics(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str] = TOPICS,
                 starting_offsets: str = "latest", options: dict | None = None,
                 streaming: bool = True, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics; key and value decoded as UTF-8 text.

    ``options`` pass through to the consumer (for example
    ``{"kafka.group.id": "detector"}``). Offsets are kept in the query's
    checkpoint, so a restart resumes where the last committed batch ended.
    ``max_offsets_per_trigger`` bounds a micro-batch of a stream; without it, a
    first start from the earliest offset takes the whole backlog as one batch.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    found = kafka_options(bootstrap_servers, topics, starting_offsets, max_offsets_per_trigger, options)
    return reader.format("kafka").options(**found).load().select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp", F.col("timestampType").alias("timestamp_type"),
        "headers")


def parquet_topics(spark: SparkSession, path: str, topics: Iterable[str] = TOPICS,
                   streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records stored as parquet, batch or as a stream of newly arriving files."""
    if streaming:
        r = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = r.parquet(path)
    else:
        df = spark.read.parquet(path)
    return df.filter(F.col("topic").isin(*topics))


def read_topics(records: DataFrame, topics: Iterable[str] = TOPICS) -> DataFrame:
    """Records of the subscribed topics with ``arrival`` and header ``event_time`` decoded.

    Repeats and null keys are kept; ``event_time`` is null when no valid
    timestamp header is present.
    """
    df = decode_records(records.filter(F.col("topic").isin(*topics)))
    return df.select("topic", "partition", "offset", "key", "value", "arrival", "event_time")


def merge_topics(*inputs: DataFrame) -> DataFrame:
    """UNION ALL of topic inputs; duplicates are kept, events have no id."""
    cols = ["topic", "partition", "offset", "key", "value"]
    out = inputs[0].select(*cols)
    for df in inputs[1:]:
        out = out.unionByName(df.select(*cols))
    return out


def header(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), F.encode(value, "UTF-8").alias("value"))


def routed_to_records(routed: DataFrame, extra_headers: dict[str, Column] | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Routed events as topic records: key = ip, value = body, event time in a header.

    The ``timestamp`` header carries the event time as decimal digits (the
    body no longer has it), ``type`` the routing type; ``extra_headers``
    may add source positions. The columns in ``keep`` stay beside the record.
    """
    hs = [header("timestamp", F.col("event_time").cast("string")),
          header("type", F.when(F.col("topic") == "clicks", F.lit("click")).otherwise(F.lit("view")))]
    for name, value in (extra_headers or {}).items():
        hs.append(header(name, value.cast("string")))
    return routed.select("topic", F.col("ip").alias("key"), F.col("body").alias("value"),
                         F.array(*hs).alias("headers"), *keep)


def write_topics(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write topic records as parquet, one folder per topic."""
    with folders_written_unsorted(records.sparkSession):
        records.write.mode(mode).partitionBy("topic").parquet(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Publish topic records to Kafka, keyed by ip; the ``topic`` column picks the topic."""
    w = (records.select("topic", "key", "value", "headers").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
