import json
import math

from pyspark.sql import functions as F

from clickwatch.functions import epoch_text_to_seconds, id_to_ip, object_without_keys


def test_epoch_text(spark):
    texts = ["0", "1772409600", "0001772409600", "253402300799", "253402300800", "-1", "1.0", "abc", "", " 1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(epoch_text_to_seconds(F.col("t"))).collect()]
    assert got == [0, 1772409600, 1772409600, 253402300799, None, None, None, None, None, None]


def test_id_to_ip(spark):
    df = spark.createDataFrame([(0,), (254,), (255,), (70000,)], "u bigint")
    assert [r[0] for r in df.select(id_to_ip(F.col("u"))).collect()] == [
        "172.10.0.0", "172.10.0.254", "172.10.1.0", "172.10.274.130"]


def test_body_keeps_last_duplicate_and_nesting(spark):
    line = '{"category_id":"1003","ip":"x","x":{"y":[1,{"z":2}]},"category_id":7,"unix_time":"1"}'
    df = spark.createDataFrame([(line,), ('{"ip":"x"}',)], "v string")
    bodies = [json.loads(r[0]) for r in df.select(object_without_keys(F.col("v"), ["ip", "unix_time"])).collect()]
    assert bodies == [{"x": {"y": [1, {"z": 2}]}, "category_id": 7}, {}]


def test_body_parses_an_object_once(spark):
    body = str(object_without_keys(F.col("v"), ["ip"]))
    # What stands before this closing brace is for objects with very long numbers.
    assert body.split("'}')")[-1].count("from_json(") == 1
