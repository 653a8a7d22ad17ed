"""Deduplication operators."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def distinct_except(df: DataFrame, ignore: Iterable[str], rows_per_task: int = 100_000) -> DataFrame:
    """Rows equal in every column but ``ignore`` count once (NULLs compare equal).

    One shuffle on the compared columns. Copies are few, so nothing is compared before it:
    a task would hold all different rows of its part of the files in memory. The kept
    row's ignored columns come from any one of the copies. The rows are counted first: more
    rows are dealt among more tasks, so a task's memory does not grow with the table.
    """
    skip = set(ignore)
    compared = [c for c in df.columns if c not in skip]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))
    return df.repartition(tasks, *compared).dropDuplicates(compared)
