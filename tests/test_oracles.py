import pytest

from clickwatch.plans import events, topics


def test_flagship_count_on_events(spark, data_dir):
    assert events.day_scale_bots_on_events(spark, f"{data_dir}/sf0.001").count() == 139
