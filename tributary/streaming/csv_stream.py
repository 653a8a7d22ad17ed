"""Streaming upsert of the session-item serving table from arriving CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tributary.operators.merge import merge_into, read_merged
from tributary.plans.serving import session_item_rows
from tributary.session import use_utc

LINE_RECORD = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])


KEY = ["session_id", "item_in_session"]
VALUES = ["artist_name", "song_title", "duration"]


def latest_items(rows: DataFrame) -> DataFrame:
    """One row per session item: the line latest in ``_order``."""
    best = rows.groupBy(*KEY).agg(F.max_by(F.struct(*VALUES, "_order"), "_order").alias("_v"))
    return best.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in [*VALUES, "_order"]])


def session_items(spark: SparkSession, table_path: str) -> DataFrame:
    """The serving table as of the last merged batch."""
    return read_merged(spark, table_path, latest_items).drop("_order")


def session_item_stream(
    spark: SparkSession, lines_root: str, table_path: str, checkpoint: str, files_per_batch: int = 4
) -> None:
    """Upsert the session-item table per micro-batch of arriving line records.

    Line records are JSON (file_name, line_no, line). Each batch is reduced to
    the latest line per (session_id, item_in_session) and merged by key,
    keeping the line latest in (file_name, line_no) order, so restarts and
    retried batches give the same table.
    """
    use_utc(spark)
    stream = (
        spark.readStream.schema(LINE_RECORD)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .json(lines_root)
    )
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = session_item_rows(batch, with_order=True)
        merge_into(spark, latest, table_path, latest_items)

    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
