"""Fact and dimension stored side by side: right joins, no shuffle, no bucket filled by one key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tributary.operators.colocate import PART, store_colocated
from tributary.plans import loads
from tributary.session import work_path
from tributary.sources.tables import read_table

WAREHOUSE_FACT_SQL = """
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(userId) AS INTEGER) AS user_id, level,
       song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM log_events JOIN song_meta ON song = title AND artist = artist_name AND length = duration
WHERE page = 'NextSong'"""


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_key_with_half_of_all_rows_is_spread(spark, no_broadcast):
    keys = ["hit"] * 4000 + [None] * 1000 + [f"k{i % 700}" for i in range(3000)]
    fact = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, at int")
    names = spark.createDataFrame([(k, f"name of {k}", 1) for k in {*keys} - {None}] + [("unused", "x", 1)], "k string, name string, _key int")
    fact, names = store_colocated(spark, fact, names.drop("_key"), "k", work_path(spark, "spread"), rows_per_bucket=500)
    sizes = [r[0] for r in fact.groupBy(F.input_file_name()).count().select("count").collect()]
    assert sum(sizes) == len(keys) and max(sizes) < 3 * len(keys) / 16
    joined = fact.join(names, ["k", PART])
    assert exchanges(joined) == 0
    got = Counter((r.k, r.name) for r in joined.collect())
    assert got == {(k, f"name of {k}"): n for k, n in Counter(keys).items() if k}
    empty, _ = store_colocated(spark, fact.drop(PART).limit(0), names.drop(PART), "k", work_path(spark, "none"))
    assert empty.count() == 0


def test_song_counts_join_stored_tables_without_reshuffling(spark, root, no_broadcast):
    log, songs = read_table(spark, root, "log_events"), read_table(spark, root, "song_meta")
    counts = loads.colocated_song_plays(spark, log, songs, work_path(spark, "songs"), rows_per_bucket=100)
    assert exchanges(counts) == 1  # the sums of each song's parts
