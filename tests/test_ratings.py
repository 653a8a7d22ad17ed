"""Elo ratings against a plain replay in date order."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.compare import data_dir
from tributary.plans import ratings

RECORD = "fight_url string, profile_url string, date string, result string"


def replay(records):
    bouts = defaultdict(set)
    for r in records:
        bouts[r["fight_url"]].add((r["profile_url"].rsplit("/", 1)[-1], r["date"], r["result"]))
    days = defaultdict(list)
    for sides in bouts.values():
        if len(sides) == 2 and len({s[0] for s in sides}) == 2 and len({s[1] for s in sides}) == 1:
            if sorted(s[2] for s in sides) in (["L", "W"], ["D", "D"]):
                days[dt.datetime.strptime(min(sides)[1], "%B %d, %Y").date()].append(sorted(sides))
    rating, peak, count, last = defaultdict(lambda: 1500.0), {}, defaultdict(int), {}
    for day in sorted(days):
        held = dict(rating)
        for sides in days[day]:
            for (me, _, result), (other, _, _) in (sides, sides[::-1]):
                expected = 1 / (1 + 10 ** ((held.get(other, 1500.0) - held.get(me, 1500.0)) / 400))
                rating[me] += 32 * ({"W": 1, "D": 0.5, "L": 0}[result] - expected)
                count[me], last[me] = count[me] + 1, day
        for me in {s[0] for sides in days[day] for s in sides}:
            peak[me] = max(peak.get(me, 0.0), rating[me])
    return {f: (rating[f], peak[f], count[f], last[f]) for f in last}


def assert_replayed(got, records):
    want = replay(records)
    assert len(got) == len(want) and {r.fighter_id for r in got} == set(want)
    for r in got:
        rating, peak, count, last = want[r.fighter_id]
        assert (r.bouts, r.last_fight) == (count, last)
        assert r.rating == pytest.approx(rating, abs=1e-6) and r.peak_rating == pytest.approx(peak, abs=1e-6)
    if got:
        assert sum(r.rating for r in got) / len(got) == pytest.approx(1500)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_ratings_equal_a_replay(spark, sf):
    records = spark.read.parquet(data_dir(sf) + "/fight_rounds.parquet").select("fight_url", "profile_url", "date", "result")
    assert_replayed(ratings.fighter_elo_ratings(spark, data_dir(sf)).collect(), [r.asDict() for r in records.collect()])


def test_one_fighter_in_every_bout_and_bouts_that_do_not_count(spark):
    day = lambda k: (dt.date(2020, 1, 1) + dt.timedelta(k)).strftime("%B %d, %Y")
    rows = []
    for k in range(300):  # a long chain: each result depends on all before it; every third day has two bouts
        rows += [(f"f/{k}", "p/champion", day(k - k % 3 // 2), "W" if k % 4 else "L"), (f"f/{k}", f"p/{k % 17}", day(k - k % 3 // 2), "L" if k % 4 else "W")]
    rows += [("f/d", "p/1", day(5), "D"), ("f/d", "p/2", day(5), "D"), ("f/d", "p/2", day(5), "D")]
    rows += [("f/nc", "p/1", day(6), "NC"), ("f/nc", "p/2", day(6), "NC"), ("f/alone", "p/3", day(6), "W")]
    rows += [("f/dates", "p/1", day(6), "W"), ("f/dates", "p/2", day(7), "L"), ("f/both", "p/1", day(8), "W"), ("f/both", "p/1", day(8), "L")]
    rows += [("f/two", "p/1", day(9), "W"), ("f/two", "p/2", day(9), "W"), ("f/three", "p/1", day(9), "W"), ("f/three", "p/2", day(9), "L"), ("f/three", "p/4", day(9), "L")]
    table = spark.createDataFrame(rows, RECORD)
    assert_replayed(ratings.ratings(table).collect(), [r.asDict() for r in table.collect()])
    assert ratings.ratings(table.limit(0)).count() == 0


def test_a_long_career_needs_few_passes(spark, monkeypatch):
    frame, stored = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: stored.append(1) or checkpoint(self, *a, **k))
    day = lambda k: (dt.date(1990, 1, 1) + dt.timedelta(k)).strftime("%B %d, %Y")
    rows = []
    for k in range(1200):
        won = k % 3 > 0
        rows += [(f"f/{k}", "p/champion", day(k), "W" if won else "L"), (f"f/{k}", f"p/{k % 400}", day(k), "L" if won else "W")]
    table = spark.createDataFrame(rows, RECORD)
    assert_replayed(ratings.ratings(table).collect(), [r.asDict() for r in table.collect()])
    assert len(stored) <= 6
