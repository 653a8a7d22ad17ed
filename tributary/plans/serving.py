"""Query-first serving tables from the daily event CSV exports.

Each table answers one lookup and is keyed like a wide-column store table:
the rows of one key are last-write-wins (the line written last, by file name
then line number, replaces earlier ones), and the table is stored by one column of
its partition key and sorted on its clustering key. A lookup takes the path of a
stored table, reads the one bucket of its key and writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.operators.keyed import read_keyed, store_keyed
from tributary.operators.sinks import write_quoted_csv
from tributary.session import use_utc, work_path
from tributary.sources.csv_lines import parse_csv_lines, scan_csv
from tributary.sources.tables import read_table

MERGE_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]


def csv_plays(lines: DataFrame) -> DataFrame:
    """Parsed data lines (header lines skipped) whose artist field is not empty."""
    data = lines.where(F.col("line_no") > 0)
    parsed = parse_csv_lines(data, schemas.EVENT_CSV_FIELDS, keep=["file_name", "line_no"])
    return parsed.where(F.col("artist") != "")


def last_write_wins(
    rows: DataFrame, key: Sequence[str], values: Sequence[str], with_order: bool = False
) -> DataFrame:
    """One row per key: the values of the row latest by (file_name, line_no).

    A partial aggregate (max_by), so a hot key never collects its rows in one
    task. ``with_order`` keeps the winning (file_name, line_no) as ``_order``.
    """
    order = F.struct("file_name", "line_no")
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values, order.alias("_order")), order).alias("_v"))
    out = [*values, "_order"] if with_order else list(values)
    return latest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in out])


def session_item_rows(lines: DataFrame, with_order: bool = False) -> DataFrame:
    p = csv_plays(lines).select(
        "file_name", "line_no",
        F.col("sessionId").try_cast("bigint").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("length").try_cast("double").alias("duration"),
    ).where(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())
    return last_write_wins(
        p, ["session_id", "item_in_session"], ["artist_name", "song_title", "duration"], with_order
    )


def user_session_rows(lines: DataFrame) -> DataFrame:
    p = csv_plays(lines).select(
        "file_name", "line_no",
        F.col("userId").try_cast("int").alias("user_id"),
        F.col("sessionId").try_cast("bigint").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    ).where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull()
    )
    return last_write_wins(
        p, ["user_id", "session_id", "item_in_session"],
        ["artist_name", "song_title", "first_name", "last_name"],
    )


def song_listener_rows(lines: DataFrame) -> DataFrame:
    p = csv_plays(lines).select(
        "file_name", "line_no",
        F.col("song").alias("song_title"),
        F.col("artist").alias("artist_name"),
        F.col("userId").try_cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    ).where(F.col("user_id").isNotNull())
    return last_write_wins(p, ["song_title", "artist_name", "user_id"], ["first_name", "last_name"])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "event_csv_lines")


def store_session_items(lines: DataFrame, path: str) -> str:
    """Store the table keyed (session_id, item_in_session): artist, title, duration."""
    return store_keyed(session_item_rows(lines), path, "session_id", ["session_id", "item_in_session"])


def store_user_sessions(lines: DataFrame, path: str) -> str:
    """Store the table keyed ((user_id, session_id), item_in_session).

    Stored by session_id alone, so a listener with very many sessions spreads over all buckets.
    """
    return store_keyed(user_session_rows(lines), path, "session_id", ["user_id", "session_id", "item_in_session"])


def store_song_listeners(lines: DataFrame, path: str) -> str:
    """Store the table keyed (song_title, (artist_name, user_id))."""
    return store_keyed(song_listener_rows(lines), path, "song_title", ["song_title", "artist_name", "user_id"])


def song_at(spark: SparkSession, path: str, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, title and length of the song played at one item of a session."""
    t = read_keyed(spark, path, session_id=session_id).where(F.col("item_in_session") == item_in_session)
    return t.select("artist_name", "song_title", "duration")


def songs_of_session(spark: SparkSession, path: str, user_id: int, session_id: int) -> DataFrame:
    """The songs of one user's session in play order, with the user's name."""
    t = read_keyed(spark, path, session_id=session_id).where(F.col("user_id") == user_id)
    return t.select("item_in_session", "artist_name", "song_title", "first_name", "last_name").orderBy("item_in_session")


def listeners_of(spark: SparkSession, path: str, title: str) -> DataFrame:
    """Every user who listened to a song title."""
    return read_keyed(spark, path, song_title=title).select("user_id", "artist_name", "first_name", "last_name")


def session_item_table(spark: SparkSession, root: str) -> DataFrame:
    """Serving table for songs by session and item, stored and read again."""
    return read_keyed(spark, store_session_items(_lines(spark, root), work_path(spark, "session-item")))


def user_session_table(spark: SparkSession, root: str) -> DataFrame:
    """Serving table for a user's session in order, stored and read again."""
    return read_keyed(spark, store_user_sessions(_lines(spark, root), work_path(spark, "user-session")))


def song_listeners_table(spark: SparkSession, root: str) -> DataFrame:
    """Serving table for the listeners of a song, stored and read again."""
    return read_keyed(spark, store_song_listeners(_lines(spark, root), work_path(spark, "song-listeners")))


def _matching(table: DataFrame, **keys) -> DataFrame:
    """The rows that hold every given key; None leaves a key open."""
    for column, value in keys.items():
        if value is not None:
            table = table.where(F.col(column) == value)
    return table


def session_item_lookup(
    spark: SparkSession, root: str, session_id: int | None = None, item_in_session: int | None = None
) -> DataFrame:
    """The song at one item of a session; keys not given default to the smallest among what the others leave."""
    path = store_session_items(_lines(spark, root), work_path(spark, "session-item"))
    if session_id is None or item_in_session is None:
        left = _matching(read_keyed(spark, path), session_id=session_id, item_in_session=item_in_session)
        least = left.agg(F.min(F.struct("session_id", "item_in_session")).alias("k")).first().k
        session_id, item_in_session = least or (None, None)
    return song_at(spark, path, session_id, item_in_session)


def user_session_lookup(
    spark: SparkSession, root: str, user_id: int | None = None, session_id: int | None = None
) -> DataFrame:
    """One user's session in play order; keys not given default to the longest session among what the others leave."""
    path = store_user_sessions(_lines(spark, root), work_path(spark, "user-session"))
    if user_id is None or session_id is None:
        left = _matching(read_keyed(spark, path), user_id=user_id, session_id=session_id)
        longest = left.groupBy("user_id", "session_id").count().orderBy(F.desc("count"), "user_id", "session_id").first()
        user_id, session_id = longest[:2] if longest else (None, None)
    return songs_of_session(spark, path, user_id, session_id)


def song_listeners_lookup(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """The listeners of a song title, by default the one that most users heard; ties by smallest title."""
    path = store_song_listeners(_lines(spark, root), work_path(spark, "song-listeners"))
    if title is None:
        heard = read_keyed(spark, path).groupBy("song_title").agg(F.count_distinct("user_id").alias("n"))
        most = heard.orderBy(F.desc("n"), "song_title").first()
        title = most.song_title if most else None
    return listeners_of(spark, path, title)


def merge_event_csv(spark: SparkSession, csv_root: str, out_path: str) -> int:
    """Merge every daily CSV file below ``csv_root`` into one quoted CSV of play rows.

    Returns the number of rows that the exported file holds.
    """
    rows = scan_csv(spark, csv_root, schemas.EVENT_CSV)
    text = rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in MERGE_COLUMNS])
    write_quoted_csv(text.where(F.col("artist") != ""), out_path, single_file=True)
    return read_event_csv(spark, out_path).count()


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a merged CSV, every field as text."""
    schema = ", ".join(f"`{c}` string" for c in MERGE_COLUMNS)
    back = spark.read.options(header=True, escape='"', quote='"').schema(schema).csv(path)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in MERGE_COLUMNS])
