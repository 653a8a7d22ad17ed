"""Catalogue quality reports: keys whose source files disagree.

The song catalogue arrives as one file per song; the same artist or song id
can come with different attributes in different files. These reports list
such keys with every variant, to guide catalogue repair before loads that
keep one variant per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.match import catalogue_index, match_plays
from tributary.plans.log import plays
from tributary.session import use_utc
from tributary.sources.tables import read_table

ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
WITH v AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_meta
  WHERE artist_id IS NOT NULL
), c AS (SELECT artist_id, count(*) AS variants FROM v GROUP BY artist_id HAVING count(*) > 1)
SELECT v.artist_id, c.variants, v.artist_name AS name, v.artist_location AS location,
       v.artist_latitude AS latitude, v.artist_longitude AS longitude,
       (SELECT count(*) FROM song_meta s WHERE s.artist_id = v.artist_id AND s.artist_name IS NOT DISTINCT FROM v.artist_name
          AND s.artist_location IS NOT DISTINCT FROM v.artist_location AND s.artist_latitude IS NOT DISTINCT FROM v.artist_latitude
          AND s.artist_longitude IS NOT DISTINCT FROM v.artist_longitude) AS songs
FROM v JOIN c USING (artist_id)"""


def artist_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids whose songs disagree on name, location or coordinates: every variant.

    One row per (artist_id, variant) with the number of variants of the
    artist and the number of catalogue rows carrying that variant.
    """
    use_utc(spark)
    songs = read_table(spark, root, "song_meta").where(F.col("artist_id").isNotNull())
    attrs = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    v = songs.groupBy("artist_id", *attrs).agg(F.count(F.lit(1)).alias("songs"))
    n = v.groupBy("artist_id").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    return v.join(n, "artist_id").select(
        "artist_id", "variants",
        F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        "songs",
    )


SONG_VERSION_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (src_file) FROM log_events WHERE page = 'NextSong'),
v AS (SELECT DISTINCT song_id, title, artist_name, year, duration FROM song_meta WHERE song_id IS NOT NULL),
c AS (SELECT song_id, count(*) AS variants FROM v GROUP BY song_id HAVING count(*) > 1)
SELECT v.song_id, c.variants, v.title, v.artist_name, v.year, v.duration,
       (SELECT count(*) FROM p WHERE p.song = v.title AND p.artist = v.artist_name AND p.length = v.duration) AS plays
FROM v JOIN c USING (song_id)"""


def song_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song ids whose files disagree on title, artist, year or duration, with each
    variant's exact-match plays (deduplicated NextSong rows equal on title,
    artist name and duration)."""
    use_utc(spark)
    songs = read_table(spark, root, "song_meta").where(F.col("song_id").isNotNull())
    v = songs.select("song_id", "title", "artist_name", "year", "duration").distinct()
    n = v.groupBy("song_id").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    conflicted = v.join(n, "song_id")
    keys = conflicted.select(
        F.col("title").alias("_m_title"), F.col("artist_name").alias("_m_artist"), F.col("duration").alias("_m_length")
    ).distinct().withColumn("_hit", F.lit(1))
    p = plays(read_table(spark, root, "log_events"))
    counted = match_plays(p, keys, how="inner").groupBy("song", "artist", "length").agg(
        F.count(F.lit(1)).alias("plays")
    )
    c = conflicted.join(
        counted,
        (conflicted["title"] == counted["song"]) & (conflicted["artist_name"] == counted["artist"])
        & (conflicted["duration"] == counted["length"]),
        "left",
    )
    return c.select(
        "song_id", "variants", "title", "artist_name", "year", "duration",
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
    )
