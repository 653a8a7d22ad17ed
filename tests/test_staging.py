"""Staging by CSV text and by JSON paths, and reloads of song files."""

import csv
import hashlib
import json
from tributary import schemas
from tributary.plans import loads
from tributary.session import work_path


def expected_row(fields):
    """One staged row by plain Python."""
    kinds = {"itemInSession": int, "sessionId": int, "status": int, "userId": int, "length": float,
             "registration": lambda x: int(float(x)), "ts": lambda x: int(float(x))}
    out = []
    for name, text in zip(schemas.EVENT_CSV_FIELDS, fields):
        try:
            out.append((kinds[name](text.strip()) if name in kinds else text) if text else None)
        except ValueError:
            out.append(None)
    return out


def test_song_files_loaded_again_change_nothing(spark):
    columns = "src_file string, song_id string, title string, artist_id string, artist_name string, duration double"
    files = spark.createDataFrame([("b", "S", "late", "A", "late", 2.0), ("a", "S", "first", "A", "first", 1.0)], columns)
    files = files.selectExpr("*", "0 year", "'' artist_location", "0D artist_latitude", "0D artist_longitude")
    base = work_path(spark, "test-files")
    for batch in (files, files, files.where("src_file = 'b'")):
        songs, artists = loads.load_song_files(spark, batch, base)
        assert [(r.title, r.duration) for r in songs.collect()] == [("first", 1.0)]
        assert [r.name for r in artists.collect()] == ["first"]
