"""Staging, gates, reports, previews and keyed lookups against independent statements."""

import os

import pytest

from tests.compare import assert_same, data_dir, duck, rows_of_spark
from tests.test_loads import _planned_files
from tributary import schemas
from tributary.operators.keyed import read_keyed, store_keyed
from tributary.operators.sinks import write_parquet
from tributary.plans import loads, serving
from tributary.session import work_path

both = pytest.mark.parametrize("sf", ["sf0.01", "odd"])

STAGED_EVENTS_SQL = """
SELECT artist AS artist_name, auth, firstName AS user_first_name, gender AS user_gender, itemInSession AS item_in_session,
       lastName AS user_last_name, length AS song_length, level AS user_level, location, method, page,
       CAST(CAST(registration AS BIGINT) AS VARCHAR) AS registration, sessionId AS session_id, song AS song_title, status,
       CAST(ts AS VARCHAR) AS ts, userAgent AS user_agent, TRY_CAST(trim(userId) AS INTEGER) AS user_id
FROM log_events"""
STAGED_SONGS_SQL = """
SELECT song_id, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, title, duration, year
FROM song_meta"""
LATEST_LINES_SQL = """
WITH f AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
         lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS v
  FROM event_csv_lines WHERE line_no > 0
), p AS (
  SELECT file_name, line_no, v[1] AS artist_name, v[14] AS song_title, TRY_CAST(v[7] AS DOUBLE) AS duration, v[3] AS first_name,
         v[6] AS last_name, TRY_CAST(v[5] AS INTEGER) AS item_in_session, TRY_CAST(v[13] AS BIGINT) AS session_id,
         TRY_CAST(v[17] AS INTEGER) AS user_id
  FROM f WHERE v[1] <> ''
)
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) AS place FROM p WHERE {kept}
) WHERE place = 1"""


@both
def test_first_artist_rows_are_never_mixed(spark, sf):
    con = duck(data_dir(sf))
    rows = con.execute("SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_meta").fetchall()
    got = [tuple(r) for r in loads.upsert_batch_artists(spark, data_dir(sf)).collect()]
    assert set(got) <= set(rows) and sorted(r[0] for r in got) == sorted({r[0] for r in rows if r[0] is not None})


@both
@pytest.mark.parametrize("table,key,kept,columns", [
    (serving.session_item_table, "session_id, item_in_session", "session_id IS NOT NULL AND item_in_session IS NOT NULL",
     "session_id, item_in_session, artist_name, song_title, duration"),
    (serving.user_session_table, "user_id, session_id, item_in_session", "user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL",
     "user_id, session_id, item_in_session, artist_name, song_title, first_name, last_name"),
    (serving.song_listeners_table, "song_title, artist_name, user_id", "user_id IS NOT NULL",
     "song_title, artist_name, user_id, first_name, last_name"),
])
def test_serving_tables_keep_the_latest_line(spark, sf, table, key, kept, columns):
    sql = LATEST_LINES_SQL.format(key=key, kept=kept, columns=columns)
    assert_same(table(spark, data_dir(sf)), duck(data_dir(sf)), sql, columns.split(", "))


def test_lookups_open_one_bucket_and_write_nothing(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 97 if k % 2 else 5, k, "x") for k in range(4000)], "k long, at int, pad string")
    path = store_keyed(rows, work_path(spark, "keyed"), "k", ["k", "at"], rows_per_file=250)
    monkeypatch.setattr("pyspark.sql.DataFrame.write", None)
    assert rows_of_spark(read_keyed(spark, path)) == rows_of_spark(rows)
    for k, files in ((8, 2), (5, 10)):  # half of all rows have one key; their bucket is written as several files
        hit = read_keyed(spark, path, k=k)
        assert rows_of_spark(hit) == rows_of_spark(rows.where(rows.k == k)) and 1 <= _planned_files(hit) <= files
    assert read_keyed(spark, path, k=1000).count() == 0 and read_keyed(spark, path, k=None).count() == 0


def test_merged_csv_counts_its_rows(spark, tmp_path):
    folder = tmp_path / "in" / "1"
    folder.mkdir(parents=True)
    line = lambda artist: ",".join([artist, *("x" for _ in schemas.EVENT_CSV_FIELDS[1:])])
    (folder / "2024-03-01-events.csv").write_text("\n".join([",".join(schemas.EVENT_CSV_FIELDS), line('"A, ""b"""'), line(""), line("C")]) + "\n")
    assert serving.merge_event_csv(spark, str(tmp_path / "in"), f"file://{tmp_path}/out") == 2
    assert sorted(r.artist for r in serving.read_event_csv(spark, f"file://{tmp_path}/out").collect()) == ['A, "b"', "C"]


def test_small_folders_are_dealt_among_tasks(spark, tmp_path):
    rows = spark.range(60).selectExpr("id", "id % 20 as folder")
    path = write_parquet(rows, f"{tmp_path}/many", ["folder"], many_folders=True)
    files = spark.read.parquet(path).selectExpr("folder", "_metadata.file_name as file").distinct().collect()
    assert len(files) == 20 and len({r.file.split("-")[1] for r in files}) > 3
    assert spark.read.parquet(path).distinct().count() == 60


def test_many_folders_hold_the_rows_and_names_that_spark_writes(spark, tmp_path):
    rows = [(1, "a b", "x"), (1, "a b", "x2"), (2, "a/b:é%", "y"), (2, None, "z"), (2, "", "z"), (None, "q", None)]
    df = spark.createDataFrame(rows, "year int, name string, v string")
    df.write.partitionBy("year", "name").parquet(f"{tmp_path}/plain")
    for _ in range(2):  # the second write replaces the first
        write_parquet(df, f"{tmp_path}/many", ["year", "name"], many_folders=True)
    plain, many = ((sorted(map(str, spark.read.parquet(p).collect())), sorted(f[len(p):] for f, _, _ in os.walk(p))) for p in (f"{tmp_path}/plain", f"{tmp_path}/many"))
    assert many == plain
    assert os.path.exists(f"{tmp_path}/many/_SUCCESS")
    assert not list(tmp_path.glob("many/*/*/.*.crc"))  # written without Hadoop's process for each file
