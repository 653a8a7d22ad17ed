"""Every query with a DuckDB statement gives the same rows as the statement, on
the sf0.01 tables and on the small table copy with NULLs, repeats and odd keys."""

import os

import pytest

from tests.compare import assert_same, duck
from tributary.plans import  fights

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    base = os.environ["TEST_DATA_DIR"]
    return {f: duck(os.path.join(base, f)) for f in FOLDERS}


def test_fighters_table_matches_sql(spark, root, con):
    assert_same(fights.fighters_dimension_table(spark, root), con, fights.FIGHTERS_DIMENSION_SQL)
