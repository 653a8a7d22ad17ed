"""CSV sources: a table of raw CSV text lines, and a folder tree of CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',  # a quote inside a quoted field is doubled
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_csv_lines(
    lines: DataFrame,
    fields: Sequence[str],
    line_col: str = "line",
    keep: Sequence[str] = (),
    sep: str = ",",
) -> DataFrame:
    """Split each text line as CSV into the named text fields.

    Empty fields come back as '' (never NULL), quoted fields are unquoted and
    doubled quotes undone; ``keep`` columns of the input ride along.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = lines.select(*keep, F.from_csv(F.col(line_col), schema, {**CSV_OPTIONS, "sep": sep}).alias("_r"))
    return parsed.select(*keep, *[F.coalesce(F.col(f"_r.`{f}`"), F.lit("")).alias(f) for f in fields])


def number_lines(spark: SparkSession, root: str, path: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of the text files below ``root``: file_name, line_no (from 0 in each file), line.

    Several tasks may read one file, and none knows how many lines lie before its part. So
    each line is stored below ``path``, a new folder, with its part and its order there; the
    lines of earlier parts are counted from that copy, which no lost executor can change.
    """
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root)
    text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    ).write.parquet(path)
    lines = spark.read.parquet(path)
    parts = lines.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")
    return lines.join(parts.select("file_name", "part", shift.alias("shift")), ["file_name", "part"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )


def scan_csv(
    spark: SparkSession,
    root: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    pattern: str = "*.csv",
) -> DataFrame:
    """Read every CSV file below ``root``; each file's header line is skipped."""
    return (
        spark.read.schema(schema)
        .options(**{**CSV_OPTIONS, "sep": sep})
        .option("header", header)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .option("mode", "PERMISSIVE")
        .csv(root)
    )
