"""Parsers for scraped profile and fight text: body measures, records, dates,
ids from urls, weight classes and location parts. Text that does not parse
gives NULL; '--' and '' are missing-value markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKERS = ("--", "")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def missing_to_null(col: str | Column) -> Column:
    """'--', '' (after trimming) and NULL all become NULL; other text is kept."""
    c = _c(col)
    return F.when(F.trim(c).isin(*MISSING_MARKERS), F.lit(None)).otherwise(c)


def _cm(inches: Column) -> Column:
    """Inches to whole centimetres, half up, in exact decimal arithmetic."""
    return F.round(inches.cast("decimal(12,0)") * F.lit(2.54).cast("decimal(4,2)"), 0).cast("int")


HEIGHT_PATTERN = r"^\s*(\d+)'\s*(?:(\d+)\s*\")?\s*$"
INCH_PATTERN = r"^\s*(\d+)\s*\"\s*$"


def height_cm(col: str | Column) -> Column:
    """feet' inches" or feet' -> centimetres (5' 10" -> 178, 6' -> 183, -- -> NULL)."""
    c = _c(col)
    feet = F.regexp_extract(c, HEIGHT_PATTERN, 1)
    inch = F.regexp_extract(c, HEIGHT_PATTERN, 2)
    total = feet.try_cast("int") * 12 + F.coalesce(F.nullif(inch, F.lit("")).try_cast("int"), F.lit(0))
    return F.when(c.rlike(HEIGHT_PATTERN), _cm(total))


def inches_cm(col: str | Column) -> Column:
    """inches" -> centimetres (72" -> 183, -- -> NULL)."""
    c = _c(col)
    return F.when(c.rlike(INCH_PATTERN), _cm(F.regexp_extract(c, INCH_PATTERN, 1).try_cast("int")))


def weight_lbs(col: str | Column) -> Column:
    """'155 lbs.' -> 155."""
    c = _c(col)
    p = r"^\s*(\d+)\s*lbs\.?\s*$"
    return F.when(c.rlike(p), F.regexp_extract(c, p, 1).try_cast("int"))


RECORD_PATTERN = r"Record:\s*(\d+)-(\d+)-(\d+)(?:\s*\(\s*(\d+)\s*NC\s*\))?"


def record_parts(col: str | Column) -> list[Column]:
    """'Record: W-L-D (N NC)' -> wins, losses, draws, no_contest (0 when absent)."""
    c = _c(col)
    ok = c.rlike(RECORD_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(c, RECORD_PATTERN, i).try_cast("int"))

    nc = F.when(ok, F.coalesce(F.nullif(F.regexp_extract(c, RECORD_PATTERN, 4), F.lit("")).try_cast("int"), F.lit(0)))
    return [part(1).alias("wins"), part(2).alias("losses"), part(3).alias("draws"), nc.alias("no_contest")]


def long_date(col: str | Column) -> Column:
    """'March 02, 2024' (full English month name) -> date."""
    return F.try_to_date(_c(col), "MMMM d, yyyy")


def short_date(col: str | Column) -> Column:
    """'Jul 14, 1988' (abbreviated month) -> date."""
    return F.try_to_date(_c(col), "MMM d, yyyy")


def last_segment(col: str | Column) -> Column:
    """Text after the last '/' of a url."""
    return F.substring_index(_c(col), "/", -1)


def weight_class(col: str | Column) -> Column:
    """Bout text without outer blanks, a trailing ' Bout', then a trailing ' Title'."""
    t = F.trim(_c(col))
    t = F.regexp_replace(t, r" Bout$", "")
    return F.regexp_replace(t, r" Title$", "")


def landed(col: str | Column) -> Column:
    """The a of 'a of b'."""
    return F.regexp_extract(_c(col), r"^\s*(\d+)\s+of\s+\d+\s*$", 1).try_cast("int")


def attempted(col: str | Column) -> Column:
    """The b of 'a of b'."""
    return F.regexp_extract(_c(col), r"^\s*\d+\s+of\s+(\d+)\s*$", 1).try_cast("int")


def clock_seconds(col: str | Column) -> Column:
    """'m:ss' -> seconds; '--' and other text -> NULL."""
    c = _c(col)
    p = r"^\s*(\d+):(\d{2})\s*$"
    return F.when(
        c.rlike(p),
        F.regexp_extract(c, p, 1).try_cast("int") * 60 + F.regexp_extract(c, p, 2).try_cast("int"),
    )


def location_parts(col: str | Column) -> list[Column]:
    """'City, State, Country' or 'City, Country' -> city, state (NULL), country."""
    parts = F.split(_c(col), ", ")
    n = F.size(parts)
    city = F.trim(F.element_at(parts, 1))
    country = F.when(n >= 2, F.trim(F.element_at(parts, -1)))
    state = F.when(n == 3, F.trim(F.element_at(parts, 2)))
    return [city.alias("city"), state.alias("state"), country.alias("country")]


def location_id(city: Column, state: Column, country: Column) -> Column:
    """Lower-case hex md5 of city|state|country, a NULL state as ''."""
    return F.md5(F.concat_ws("|", F.coalesce(city, F.lit("")), F.coalesce(state, F.lit("")), F.coalesce(country, F.lit(""))))
