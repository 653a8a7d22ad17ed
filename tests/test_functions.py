"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F
from tributary.functions import measures as M
from tributary.functions.common import user_id, weekday


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_height_cases(spark):
    got = one_col(spark, ["5' 10\"", "6'", "--", "", None, "5'10\"", "2' 1\"", "tall"], M.height_cm)
    # 2' 1" = 25 in = 63.5 cm exactly: half up gives 64
    assert got == [178, 183, None, None, None, 178, 64, None]


def test_reach_cases(spark):
    assert one_col(spark, ['72"', "--", "", None, '75"'], M.inches_cm) == [183, None, None, None, 191]


def test_weight_and_missing(spark):
    assert one_col(spark, ["155 lbs.", "--", "", None], M.weight_lbs) == [155, None, None, None]
    assert one_col(spark, ["--", "", " ", "Orthodox", None], M.missing_to_null) == [None, None, None, "Orthodox", None]


def test_record_parts(spark):
    df = spark.createDataFrame([("Record: 27-6-0 (1 NC)",), ("Record: 24-6-1",), ("--",)], "r string")
    got = [tuple(r) for r in df.select(*M.record_parts("r")).collect()]
    assert got == [(27, 6, 0, 1), (24, 6, 1, 0), (None, None, None, None)]


def test_dates(spark):
    assert one_col(spark, ["March 02, 2024", "December 31, 2018", "bad"], M.long_date) == [
        dt.date(2024, 3, 2), dt.date(2018, 12, 31), None,
    ]
    assert one_col(spark, ["Jul 14, 1988", "--"], M.short_date) == [dt.date(1988, 7, 14), None]


def test_user_id_trim_and_bad_text(spark):
    assert one_col(spark, [" 12", "12", "", "null", None, "1.5"], user_id) == [12, 12, None, None, None, None]


def test_weekday_conventions(spark):
    # 2018-11-01 was a Thursday
    df = spark.createDataFrame([(dt.date(2018, 11, 1),)], "d date")
    r = df.select(weekday("d", "sun1"), weekday("d", "sun0"), weekday("d", "mon0")).first()
    assert tuple(r) == (5, 4, 3)


def test_location_parts_and_id(spark):
    df = spark.createDataFrame([("Ravin, Lihen, Australia",), ("Paris, France",)], "l string")
    rows = df.select(*M.location_parts("l")).collect()
    assert [tuple(r) for r in rows] == [("Ravin", "Lihen", "Australia"), ("Paris", None, "France")]
    ids = df.select(*M.location_parts("l")).select(
        M.location_id(F.col("city"), F.col("state"), F.col("country"))
    ).collect()
    import hashlib

    assert ids[1][0] == hashlib.md5(b"Paris||France").hexdigest()


def test_weight_class(spark):
    got = one_col(spark, ["Women's Welterweight Title Bout", " Lightweight Bout ", "Catch Weight"], M.weight_class)
    assert got == ["Women's Welterweight", "Lightweight", "Catch Weight"]


# Made-up page for the tests.
PAGE = """<html><head><title>  Ann   Doe |
 Fighter </title></head><body><a href="/a">x</a><a href="http://x/b">y</a><a href="/a">z</a>
<h1 class="t">
  <span class="name"> Ann Doe </span> <span class="record">Record: 1-0-0</span></h1>
<ul><li class="i"> <i class="label">Height:</i> 5' 4" </li>
<li><i class="label">STANCE:</i>
 Orthodox </li><li><i class="label"> Stance: </i> Southpaw</li>
<li><i class="label">Tag.Line:</i></li></ul></body></html>"""


def test_fixed_point_rounds_half_up(spark):
    from decimal import Decimal

    from tributary.functions.common import fixed_point

    got = one_col(spark, [2.5, 190.5, -2.5, 0.49999], lambda c: fixed_point(c, 18, 0), "double")
    assert got == [Decimal(3), Decimal(191), Decimal(-3), Decimal(0)]
