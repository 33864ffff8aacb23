import os

from clickwatch import jobs
from clickwatch.sources.topics import kafka_options


def _line(t, ip, kind, category):
    return '{"unix_time":%d,"ip":"%s","type":"%s","category_id":%d}' % (t, ip, kind, category)


def test_kafka_subscription_is_bounded():
    args = jobs.arguments().parse_args(["detect", "--kafka", "broker:9092", "--out", "o", "--checkpoint", "c"])
    assert kafka_options(args.kafka, starting_offsets="earliest", max_offsets_per_trigger=args.max_offsets,
                         options={"kafka.group.id": "detector"}) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "clicks,views", "includeHeaders": "true",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "5000000", "kafka.group.id": "detector"}
