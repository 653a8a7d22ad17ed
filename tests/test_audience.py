"""Audience reports on small made-up logs, against plain Python."""

import datetime as dt
import random

from tributary.plans import audience

LOG = """artist string, userId string, sessionId long, page string, level string, song string, length double, ts long,
itemInSession int, src_file string"""
START = int(dt.datetime(2024, 3, 1, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)


def store(spark, tmp_path, rows):
    rows = [{"src_file": "f", "page": "NextSong", "itemInSession": 0} | r for r in rows]
    names = [c.split()[0] for c in LOG.replace("\n", " ").split(", ")]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG).write.parquet(f"{tmp_path}/log_events.parquet")
    return str(tmp_path)


def streams_by_replay(plays):
    """Per hour (peak, first instant of it, milliseconds streamed), walking through every instant."""
    on = {}
    for session, start, length in plays:
        for t in range(start, start + length):
            on.setdefault(t, set()).add(session)
    hours = {}
    for t in sorted(on):
        peak, at, total = hours.get(t // 3600000, (0, None, 0))
        hours[t // 3600000] = (len(on[t]), t, total + len(on[t])) if len(on[t]) > peak else (peak, at, total + len(on[t]))
    return hours


def test_peaks_equal_a_walk_through_every_instant(spark, tmp_path):
    pick = random.Random(5)
    hour = START + 3600000
    plays = [(pick.choice([1, 1, 1, *range(12)]), hour + pick.randrange(-3000, 3000), pick.randrange(1, 900)) for _ in range(120)]
    plays += [(1, hour - 10, 20), (1, hour - 10, 20), (2, hour + 9000, 5), (3, hour + 9005, 5), (4, hour - 2000, 7200)]
    rows = [{"sessionId": s, "ts": t, "length": n / 1000} for s, t, n in plays]
    rows += [{"sessionId": 50, "ts": hour, "length": x} for x in (None, 0.0, -3.0)] + [{"sessionId": 51, "ts": hour, "length": 9.0, "page": "Home"}]
    got = audience.peak_concurrent_streams(spark, store(spark, tmp_path, rows)).collect()
    millis = lambda t: round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    found = {millis(r.hour_start) // 3600000: (r.peak, millis(r.peak_at), round(r.stream_hours * 3600000)) for r in got}
    assert len(got) == len(found) == 2 and found == streams_by_replay(plays)


def test_funnel_counts_only_steps_in_order(spark, tmp_path):
    steps = {  # made-up listeners: (page, level) in order of time
        1: [("Upgrade", "free"), ("Submit Upgrade", "free"), ("Home", "paid")],
        2: [("Submit Upgrade", "free"), ("Home", "paid"), ("Upgrade", "free")],
        3: [("Upgrade", "free"), ("Home", "paid"), ("Submit Upgrade", "free")],
        4: [("Upgrade", "paid"), ("Submit Upgrade", "paid")],
        5: [("Upgrade", "free"), ("Submit Upgrade", "paid"), ("Submit Upgrade", "free")],
    }
    rows = [
        {"userId": f" {u} ", "page": page, "level": level, "ts": START + k}
        for u, seen in steps.items() for k, (page, level) in enumerate(seen) for _ in range(2)
    ] + [{"userId": "", "page": "Upgrade", "level": "free", "ts": START}]
    got = audience.upgrade_funnel(spark, store(spark, tmp_path, rows)).collect()
    assert [tuple(r) for r in got] == [(2024, 3, 4, 3, 2, 0.5)]
