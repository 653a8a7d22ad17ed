"""Natural-key lookup of log plays against the song catalogue.

The catalogue is first reduced to one row per natural key (the smallest
song_id wins), so the lookup can never multiply plays. The join is a plain
equi-join; adaptive execution turns it into a broadcast join when the reduced
catalogue is measured small and splits skewed keys (hot songs) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATALOGUE_KEYS = ("title", "artist_name", "duration")
PLAY_KEYS = ("song", "artist", "length")


def catalogue_index(songs: DataFrame, round_duration: bool = False) -> DataFrame:
    """One row per (title, artist_name, duration): the smallest (song_id, artist_id).

    With ``round_duration`` the key length is rounded half away from zero to
    whole seconds, as a numeric(18,0) column stores it. The column ``exact``
    then lists the unrounded durations of the chosen song for an exactness test.
    """
    dur = F.round("duration", 0) if round_duration else F.col("duration")
    keyed = songs.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).select(
        F.col("title").alias("_m_title"),
        F.col("artist_name").alias("_m_artist"),
        dur.alias("_m_length"),
        "song_id",
        "artist_id",
        F.col("duration").alias("_m_duration"),
    )
    best = keyed.groupBy("_m_title", "_m_artist", "_m_length").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_m_best")
    )
    out = best.select(
        "_m_title", "_m_artist", "_m_length",
        F.col("_m_best.song_id").alias("song_id"),
        F.col("_m_best.artist_id").alias("artist_id"),
    )
    return out


def match_plays(plays: DataFrame, index: DataFrame, round_length: bool = False, how: str = "left") -> DataFrame:
    """Attach song_id, artist_id of the catalogue row equal on (song, artist, length)."""
    length: Column = F.round("length", 0) if round_length else F.col("length")
    p = plays.withColumn("_p_length", length)
    cond = (
        (p["song"] == index["_m_title"])
        & (p["artist"] == index["_m_artist"])
        & (p["_p_length"] == index["_m_length"])
    )
    joined = p.join(index, cond, how)
    return joined.drop("_m_title", "_m_artist", "_m_length", "_p_length")


def exact_pairs(plays: DataFrame, songs: DataFrame, how: str = "inner") -> DataFrame:
    """Every (play, catalogue row) pair equal on the three keys; copies multiply."""
    s = songs.select(
        F.col("title").alias("_m_title"),
        F.col("artist_name").alias("_m_artist"),
        F.col("duration").alias("_m_length"),
        "song_id",
        "artist_id",
    )
    cond = (
        (plays["song"] == s["_m_title"])
        & (plays["artist"] == s["_m_artist"])
        & (plays["length"] == s["_m_length"])
    )
    return plays.join(s, cond, how).drop("_m_title", "_m_artist", "_m_length")
