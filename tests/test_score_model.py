"""The bot score on made-up records and labels."""

import datetime as dt

from clickwatch.plans.analysis import bot_score_model
from clickwatch.sources.topics import TOPIC_RECORD_SCHEMA


def test_the_model_reads_stored_features_and_not_the_records_again(spark, scratch):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("clicks" if ip == "bad" else "views", 0, i, ip, f'{{"category_id":{i % 7}}}', day, 0,
             [("timestamp", str(1_772_409_600 + i).encode())]) for i in range(40) for ip in ("bad", "good", "other")]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    spark.createDataFrame([("bad", "bot", day, "x"), ("good", "human", day, "x")],
                          "ip string, label string, labeled_at timestamp, source string").write.parquet(f"{scratch}/ip_labels.parquet")
    scored = bot_score_model(spark, scratch)
    assert not [f for f in scored.inputFiles() if "topic_records" in f]
    scores = {r.ip: r.score for r in scored.collect()}
    assert scores.keys() == {"bad", "good"} and scores["bad"] > scores["good"]
