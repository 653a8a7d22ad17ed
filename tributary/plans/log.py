"""Shared derivations over the raw activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.common import ts_millis, user_id
from tributary.operators.dedupe import distinct_except
from tributary.operators.match import catalogue_index, match_plays

PLAY_PAGE = "NextSong"


def plays(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """NextSong rows; copies equal in all columns but src_file count once.

    The page filter runs before the dedupe shuffle and reaches the scan.
    Adds start_time (UTC, ms kept) and user_id (trimmed userId as int).
    """
    p = log.where(F.col("page") == PLAY_PAGE)
    if dedupe:
        p = distinct_except(p, ["src_file"])
    return p.withColumn("start_time", ts_millis("ts")).withColumn("user_id", user_id("userId"))
