"""Row selection after expensive projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after ``df`` is projected.

    A plain filter on derived columns is pushed below the projection that
    derives them, so a JSON or header parse runs once for the test and again
    for the output. Dropping rows through a generator keeps a single
    evaluation per row. Cheap tests on raw columns should stay plain filters,
    which reach the file scan.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))))
