"""Declared schemas of the raw inputs and of the star-schema tables.

Raw JSON and CSV are always read with these schemas, so no inference pass
scans the input and missing keys become NULL columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

# One JSON line of the activity log.
LOG_EVENT = _schema(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
    ("itemInSession", I), ("lastName", S), ("length", D), ("level", S),
    ("location", S), ("method", S), ("page", S), ("registration", D),
    ("sessionId", L), ("song", S), ("status", I), ("ts", L),
    ("userAgent", S), ("userId", S),
)

# One song JSON file of the catalogue.
SONG_META = _schema(
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
    ("song_id", S), ("title", S), ("duration", D), ("year", I),
)

# Field order of the daily event CSV files (all text).
EVENT_CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userId",
]
EVENT_CSV = _schema(*[(f, S) for f in EVENT_CSV_FIELDS])

# One scraped fighter profile record.
FIGHTER_PROFILE = _schema(
    ("profile_url", S), ("fighter_name", S), ("fighter_record", S),
    ("fighter_nickname", S), ("height", S), ("weight", S), ("reach", S),
    ("stance", S), ("dob", S),
)

# One scraped (fight, fighter, round, statistics table) record.
FIGHT_ROUND = _schema(
    ("event_url", S), ("event_name", S), ("date", S), ("location", S),
    ("fight_url", S), ("bout", S), ("method", S), ("time", S),
    ("time_format", S), ("referee", S), ("details", S), ("profile_url", S),
    ("result", S), ("round", I), ("fighter", S), ("kd", S), ("sig_str", S),
    ("sig_str_pct", S), ("total_str", S), ("td", S), ("td_pct", S),
    ("sub_att", S), ("rev", S), ("ctrl", S), ("head", S), ("body", S),
    ("leg", S), ("distance", S), ("clinch", S), ("ground", S),
)

# Star schema of the lake and warehouse loads.
SONGPLAYS = _schema(
    ("songplay_id", L), ("start_time", TimestampType()), ("user_id", I),
    ("level", S), ("song_id", S), ("artist_id", S), ("session_id", L),
    ("location", S), ("user_agent", S),
)
USERS = _schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = _schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = _schema(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = _schema(
    ("start_time", TimestampType()), ("hour", I), ("day", I), ("week", I),
    ("month", I), ("year", I), ("weekday", I),
)

# Declared constraints of the star schema: NOT NULL columns and primary keys.
NOT_NULL = {
    "songplays": ["start_time", "user_id"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["title"],
    "artists": ["name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}
PRIMARY_KEYS = {
    "songplays": ["songplay_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}

# Warehouse staging tables.
STAGING_EVENTS = _schema(
    ("event_id", L), ("artist_name", S), ("auth", S), ("user_first_name", S),
    ("user_gender", S), ("item_in_session", I), ("user_last_name", S),
    ("song_length", D), ("user_level", S), ("location", S), ("method", S),
    ("page", S), ("registration", S), ("session_id", L), ("song_title", S),
    ("status", I), ("ts", S), ("user_agent", S), ("user_id", I),
)
STAGING_SONGS = _schema(
    ("song_id", S), ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
    ("title", S), ("duration", D), ("year", I),
)

# Every warehouse table in load (dependency) order.
WAREHOUSE_TABLES = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
    "songplays": SONGPLAYS,
}

DATE = DateType()
