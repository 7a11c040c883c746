"""Overlapping sessions and branch peaks against every pair of a few sessions."""

import datetime as dt
import random

from shelfwatch import jobs
from shelfwatch.plans import occupancy
from shelfwatch.plans.occupancy import branch_peak_occupancy, overlapping_sessions

SCHEMA = ("session_id string, child_id string, branch_id string, checked_in_at timestamp_ntz, "
          "checked_out_at timestamp_ntz")
NOON = dt.datetime(2024, 5, 1, 12)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def made_up_sessions():
    """Short, long, zero-length and touching sessions, some over midnight."""
    pick = random.Random(2)
    rows = []
    for n in range(400):
        start = pick.randrange(0, 4000, 40)
        length = pick.choice([0, 0, 40, 80, 200, 2000])
        rows.append((None if n == 7 else f"s{n}", pick.choice(["c1", "c2", "c3", None]),
                     pick.choice(["b1", "b2", None]), at(start), at(start + length)))
    return rows


def test_overlaps_equal_those_of_all_pairs(spark):
    rows = made_up_sessions()
    expected = set()
    for a in rows:
        met = [b for b in rows if b is not a and a[1] and a[1] == b[1] and a[3] < b[4] and b[3] < a[4]]
        if met:
            expected.add((*a, len(met), sum(bool(a[2] and b[2] and a[2] != b[2]) for b in met)))
    found = [tuple(r) for r in overlapping_sessions(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_sessions_at_one_instant(spark):
    rows = [("p", "c", "b", at(5), at(5)), ("q", "c", "b", at(5), at(5)), ("r", "c", "x", at(0), at(9)),
            ("t", "c", "b", at(9), at(9)), ("u", "c", "b", at(9), at(20))]
    found = {r.session_id: (r.overlaps, r.other_branch_overlaps)
             for r in overlapping_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"p": (1, 1), "q": (1, 1), "r": (2, 2)}


def test_peaks_equal_a_count_at_every_start(spark):
    rows = made_up_sessions()
    expected = {}
    for _, _, branch, start, _ in rows:
        n = sum(r[2] == branch and r[3] <= start < r[4] for r in rows)
        best = expected.get((branch, start.date()))
        if best is None or (-n, start) < (-best[0], best[1]):
            expected[branch, start.date()] = n, start
    found = {(r.branch_id, r.visit_date): (r.peak_sessions, r.peak_at)
             for r in branch_peak_occupancy(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected


def test_overlaps_are_found_from_stored_times_alone(spark, data_dir):
    files = jobs.overlapping_sessions(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and spark.read.parquet(*files).columns == occupancy.SESSION_TIMES
