import re

from clickwatch.plans import topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _static_plan(spark, build):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_long_window_sweep_scans_once(spark, data_dir):
    plan = _static_plan(spark, lambda: topics.long_window_bots(spark, f"{data_dir}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan
