"""The continuous jobs as programs that take all their settings from outside.

``ingest`` routes the lines of new log files into topic records; ``detect``
profiles topic records and writes the ratio and bot logs. Each resumes from its
checkpoint. With ``--once`` a job works off what is there and ends.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwatch.settings import DetectionSettings
from clickwatch.sources.event_log import stream_event_log, stream_stored_lines
from clickwatch.sources.topics import kafka_topics, parquet_topics
from clickwatch.streaming.detect import DetectionOutputs, close_windows, run_until_caught_up, start_detection
from clickwatch.streaming.ingest import start_topic_ingest


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickwatch", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    both = argparse.ArgumentParser(add_help=False)
    both.add_argument("--out", required=True, help="folder that the job appends to")
    both.add_argument("--checkpoint", required=True, help="folder from which the job resumes")
    both.add_argument("--once", action="store_true", help="work off what is there, then end")
    both.add_argument("--max-files", type=int, help="most new files in one micro-batch")

    ingest = jobs.add_parser("ingest", parents=[both], help="log files to topic records")
    lines = ingest.add_mutually_exclusive_group(required=True)
    lines.add_argument("--logs", help="folder of finished log files; a line arrives when its file was last written")
    lines.add_argument("--lines", help="parquet folder of stored lines, each with its arrived_at")

    detect = jobs.add_parser("detect", parents=[both], help="topic records to ratios and bots")
    source = detect.add_mutually_exclusive_group(required=True)
    source.add_argument("--topics", help="folder of topic records")
    source.add_argument("--kafka", help="bootstrap servers of a Kafka cluster")
    detect.add_argument("--starting-offsets", default="latest", help="where a first start on Kafka begins")
    detect.add_argument("--max-offsets", type=int, default=5_000_000, help="most Kafka records in one micro-batch")
    detect.add_argument("--clock", choices=("event", "arrival"), default="event")
    detect.add_argument("--namespace", help="also append to the catalog tables of this namespace")
    detect.add_argument("--text-dump", action="store_true", help="also dump ratios as text")
    detect.add_argument("--close", action="store_true", help="with --once: no more input comes, so close all windows")
    detect.add_argument("--no-ratios", action="store_true", help="write flagged windows only")
    detect.add_argument("--partitions", type=int, help="shuffle partitions of a micro-batch")
    for f in fields(DetectionSettings):
        detect.add_argument("--" + f.name.replace("_", "-"), type=type(f.default), default=f.default)
    return parser


def detection(args: argparse.Namespace) -> tuple[DetectionSettings, DetectionOutputs]:
    """Settings and outputs of a detection job."""
    settings = DetectionSettings(**{f.name: getattr(args, f.name) for f in fields(DetectionSettings)})
    return settings, DetectionOutputs(args.out, ratios=not args.no_ratios, text_dump=args.text_dump, namespace=args.namespace)


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the job that the parsed arguments describe."""
    trigger = {"availableNow": True} if args.once else None
    if args.job == "ingest":
        lines = (stream_stored_lines(spark, args.lines, args.max_files) if args.lines
                 else stream_event_log(spark, args.logs, args.max_files).withColumnRenamed("file_modified", "arrived_at"))
        return start_topic_ingest(lines.select("value", "arrived_at"), args.out, args.checkpoint, trigger)
    if args.kafka:
        records = kafka_topics(spark, args.kafka, starting_offsets=args.starting_offsets,
                               max_offsets_per_trigger=args.max_offsets)
    else:
        records = parquet_topics(spark, args.topics, streaming=True, max_files_per_trigger=args.max_files)
    settings, outputs = detection(args)
    return start_detection(records, settings, settings.watermark_s, outputs, args.checkpoint, clock=args.clock,
                           trigger=trigger, partitions=args.partitions)


def run(spark: SparkSession, argv: Sequence[str] | None = None) -> None:
    """Run a job with the given arguments until it ends."""
    args = arguments().parse_args(argv)
    run_until_caught_up(start(spark, args))
    if args.job == "detect" and args.once and args.close:
        settings, outputs = detection(args)
        close_windows(spark, settings, settings.watermark_s, outputs)


def main(argv: Sequence[str] | None = None) -> None:
    run(SparkSession.builder.appName("clickwatch").getOrCreate(), argv)


if __name__ == "__main__":
    main()
