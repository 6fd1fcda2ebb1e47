"""Intervals by number of records, and digests of what an interval holds."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from intervalflow.jobs import restarts
from intervalflow.operators import digests, volumes
from tests import compare

START = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
END = START + dt.timedelta(days=2)


def check_tiles(tiles, times, limit, start, end):
    """The laws of even intervals: no gap, not too many records, and no needless cut."""
    assert tiles[0][0] == start and tiles[-1][1] == end
    assert all(a[1] == b[0] for a, b in zip(tiles, tiles[1:])) and all(a < b for a, b in tiles)
    held = [[t for t in times if a <= t < b] for a, b in tiles]
    assert all(len(h) <= limit or len(set(h)) == 1 for h in held)
    assert all(len(a) + len(b) > limit for a, b in zip(held, held[1:]))


def tiles_of(spark, times, limit):
    rows = [(f"e{i}", t) for i, t in enumerate(times)]
    frame = spark.createDataFrame(rows + rows[:3] + [("none", None), ("late", END)], "event_id string, ts timestamp")
    found = volumes.tile_by_volume(frame, ["event_id"], START, END, limit).orderBy("interval_start").collect()
    return [tuple(x.replace(tzinfo=dt.timezone.utc) for x in row) for row in found]


def test_intervals_hold_about_equally_many_records(spark):
    rng = random.Random(4)
    busy = START + dt.timedelta(hours=30)
    times = [START + dt.timedelta(seconds=rng.randrange(172_800)) for _ in range(300)]
    times += [busy + dt.timedelta(microseconds=rng.randrange(2000)) for _ in range(900)] + [busy] * 60
    check_tiles(tiles_of(spark, times, 25), times, 25, START, END)


@pytest.mark.parametrize("times", [[], [START], [START + dt.timedelta(hours=1)] * 40])
def test_few_times_make_one_interval(spark, times):
    assert tiles_of(spark, times, 25) == [(START, END)]


def test_pieces_of_any_split_keep_the_laws():
    rng = np.random.default_rng(2)
    for _ in range(200):
        counts = rng.integers(1, 9, rng.integers(1, 60))
        cuts = np.sort(rng.integers(0, len(counts) + 1, 5))
        parts = [x for x in np.split(np.arange(len(counts)), cuts) if len(x)]
        pieces = [p for part in parts for p in volumes.filled(((x, counts[x]) for x in np.array_split(part, 3)), 7)]
        inner = [p for p in pieces if not p.leading and p.finish is not None]
        edges = volumes.joined([p for p in pieces if p.leading or p.finish is None], 7)
        whole = sorted(inner + edges, key=lambda p: p.begin)
        assert all(a.finish == b.begin and a.n + b.n > 7 for a, b in zip(whole, whole[1:]))
        ends = [p.finish if p.finish is not None else len(counts) for p in whole]
        assert all(p.n == counts[p.begin:end].sum() and (p.n <= 7 or end - p.begin == 1) for p, end in zip(whole, ends))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_messages_are_sent_in_even_intervals(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = compare.duck(path)
    times = [t for t, in con.execute("""SELECT epoch_us(ts) FROM (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages)
        WHERE ts >= TIMESTAMPTZ '2025-02-03 00:00:00+00' AND ts < TIMESTAMPTZ '2025-03-03 00:00:00+00'""").fetchall()]
    found = restarts.backfill_even_intervals(spark, path).select(F.unix_micros("interval_start"), F.unix_micros("interval_end"), "n_records").collect()
    found = sorted(map(tuple, found))
    assert sum(n for _, _, n in found) == len(times)
    check_tiles([(a, b) for a, b, _ in found], times, 1000, 1738540800000000, 1740960000000000)


def test_digests_tell_sets_of_ids_apart(spark):
    state = spark.createDataFrame([("p", "1", "EVENTS", START, END)], "processor_name string, processor_version string, data_type string, interval_start timestamp, interval_end timestamp")

    def digest(ids):
        rows = spark.createDataFrame([(i, START) for i in ids], "event_id string, ts timestamp")
        return digests.interval_digests(rows, state, ["event_id"], "EVENTS").first()["digest"]

    assert digest(["a", "b", "c"]) == digest(["c", "a", "b", "b"])
    assert len({digest(x) for x in ([], ["a"], ["b"], ["a", "b"], ["a", "c"])}) == 5
