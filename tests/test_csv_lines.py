"""CSV line parsing against Python's csv module on made-up lines."""

import csv

from tributary import schemas
from tributary.sources.csv_lines import parse_csv_lines

# Made-up CSV lines: quoted commas, doubled quotes, empty and quoted-empty fields.
LINES = [
    'A B,Logged In,Ann,F,0,Doe,251.17011,free,"Town, ST",PUT,NextSong,1.69501E+12,5,"Say ""hi""",200,1.70928E+12,1002',
    ',Logged Out,,,3,,,free,,GET,Home,,7,,200,1.70928E+12,',
    '"",Guest,"",,1,,,paid,"",GET,About,,8,,200,1.70928E+12,""',
]


def test_parse_matches_python_csv(spark):
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(LINES)], "line_no int, line string")
    got = [tuple(r) for r in parse_csv_lines(df, schemas.EVENT_CSV_FIELDS, keep=["line_no"]).orderBy("line_no").collect()]
    want = [(i + 1, *row) for i, row in enumerate(csv.reader(LINES))]
    assert got == want
