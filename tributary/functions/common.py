"""Casts and calendar parts shared by the log jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_id(col: str | Column = "userId") -> Column:
    """Raw text user id without outer blanks as int; NULL when not an integer."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("int")


def ts_millis(col: str | Column = "ts") -> Column:
    """Epoch milliseconds as a timestamp, milliseconds kept (session zone UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def ts_seconds(col: str | Column = "ts") -> Column:
    """Epoch milliseconds as a timestamp at whole seconds (integer division)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(c / 1000).cast("bigint"))


WEEKDAY_CONVENTIONS = ("sun1", "sun0", "mon0")


def weekday(col: str | Column, convention: str = "sun1") -> Column:
    """Weekday number: 'sun1' 1=Sunday..7, 'sun0' 0=Sunday..6, 'mon0' 0=Monday..6."""
    c = F.col(col) if isinstance(col, str) else col
    if convention == "sun1":
        return F.dayofweek(c)
    if convention == "sun0":
        return F.dayofweek(c) - 1
    if convention == "mon0":
        return F.weekday(c)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(col: str | Column, weekday_convention: str = "sun1") -> list[Column]:
    """hour, day, ISO week, month, year and weekday of a timestamp, as ints."""
    c = F.col(col) if isinstance(col, str) else col
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday(c, weekday_convention).cast("int").alias("weekday"),
    ]


def date_parts(col: str | Column) -> list[Column]:
    """day, ISO week, month, year, weekday (1=Sunday) of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return [
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        F.dayofweek(c).alias("weekday"),
    ]


def fixed_point(col: str | Column, precision: int, scale: int) -> Column:
    """Fixed-point value as a numeric(precision, scale) column stores it (half up)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal({precision},{scale})")
