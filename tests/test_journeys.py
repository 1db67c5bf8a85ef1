"""Overlapping journeys and misspelt stations against DuckDB and brute force."""

import datetime as dt
import random
from collections import defaultdict

import frames
import numpy as np
import pytest

from railpulse import queries
from railpulse.plans import journeys, stations
from railpulse.session import fresh_path


@pytest.mark.parametrize("name,sql", [
    ("overlapping_journeys", journeys.OVERLAPPING_JOURNEYS_SQL),
    ("station_spellings", stations.STATION_SPELLINGS_SQL),
    ("recovered_refund_job", stations.RECOVERED_REFUNDS_SQL)])
def test_matches_duckdb(spark, small_tables, name, sql):
    got = frames.spark_rows(getattr(queries, name)(spark, small_tables))
    expected = frames.duck_rows(frames.duck(small_tables), sql)
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_clashes_match_brute_force(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 3, 9, 23, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(150):
        arrival = start + dt.timedelta(minutes=rng.randrange(240))
        departure = arrival + dt.timedelta(minutes=rng.choice([0, 0, 5, 30, 90]))
        rows.append((rng.choice(["a", "a", "b", None]), f"trip{k}", rng.choice(["X", "Y", "x"]),
                     rng.choice([arrival] * 9 + [None, departure + dt.timedelta(minutes=1)]),
                     departure, rng.choice([1.0, None])))
    rows += rows[:30]
    pairs = spark.createDataFrame(
        rows, "user_id string, trip_id string, station string, sked_arr_time timestamp, "
              "sked_dep_time timestamp, reimbursement_for_delay double")
    found = {r.trip_id: r.clashes for r in journeys.overlapping_journeys(pairs).collect()}
    trips = {r for r in ((r[0], r[1], r[2], r[3], r[4]) for r in rows)
             if r[0] and r[3] and r[3] <= r[4]}
    expected = defaultdict(int)
    for a in trips:
        for b in trips:
            if a[0] == b[0] and a[2] != b[2] and a[3] <= b[4] and b[3] <= a[4]:
                expected[a[1]] += 1
    assert found == dict(expected)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_no_near_text_is_lost(spark, edits):
    rng = random.Random(edits)

    def some(n):
        return {" " * rng.randrange(2) + "".join(rng.choices("abÉé", k=rng.randrange(7)))
                for _ in range(n)}

    texts, known = some(70), some(70)
    found = stations.near_texts(spark.createDataFrame([(t,) for t in texts], "text string"),
                                spark.createDataFrame([(t,) for t in known], "known string"), edits)
    expected = [(t, k, d) for t in texts for k in known
                if (d := _distance(t.strip(" ").lower(), k.strip(" ").lower())) <= edits]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


CALLS = ("date date, trip_id string, station string, platform bigint, sked_dep_time timestamp, "
         "sked_arr_time timestamp, act_dep_time timestamp, act_arr_time timestamp")
TICKETS = ("date date, user_id string, station string, platform int, sked_dep_time timestamp, "
           "class string, price double")


def test_recovers_only_tickets_whose_call_is_clear(spark):
    day, at = dt.date(2024, 4, 2), dt.datetime(2024, 4, 2, 8)
    late = at + dt.timedelta(minutes=30)
    calls = spark.createDataFrame(
        [(day, trip, station, 1, at, at, at, late) for trip, station in
         [("t2", "Oakham"), ("t1", "Oakham"), ("t3", "Barton"), ("t4", "Burton")]]
        + [(day, "t5", "Oakhem Road", 2, at, at, at, late)], CALLS)
    tickets = spark.createDataFrame(
        [(day, user, station, 1, at, "ECONOM", 10.0) for user, station in
         [("typo", "Okham"), ("typo", "Okham"), ("either", "Borton"), ("paid", "Oakham"),
          ("nowhere", "Quay"), ("blank", None)]]
        + [(day, "platform", "Okham", 2, at, "ECONOM", 10.0),
           (dt.date(2023, 4, 2), "old", "Okham", 1, at, "ECONOM", 10.0)], TICKETS)
    base = fresh_path(spark, "test-recovered")
    for _ in range(2):
        got = stations.run_recovered_refund_job(calls, tickets, f"{base}/recovered", f"{base}/open")
    assert [(r.trip_id, r.station, r.ticket_station, r.user_id, r.reimbursement_for_delay)
            for r in got.collect()] == [("t1", "Oakham", "Okham", "typo", 3.0)] * 2
    still_open = spark.read.json(f"{base}/open")
    assert sorted(r.user_id for r in still_open.collect()) == ["blank", "either", "nowhere", "platform"]


def _importance(boardings):
    """Moves and importance by sorting each passenger's boardings and solving the equations."""
    names = sorted({b[1] for b in boardings})
    moves = np.zeros((len(names), len(names)))
    for user in {b[0] for b in boardings}:
        own = sorted((at, station) for who, station, at in boardings if who == user)
        for (_, a), (_, b) in zip(own, own[1:]):
            moves[names.index(a), names.index(b)] += a != b
    out, n = moves.sum(axis=1), len(names)
    follow = np.where(out[:, None] > 0, moves / np.maximum(out, 1)[:, None], 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * follow.T, np.full(n, 0.15 / n))
    return {s: (moves[:, k].sum(), out[k], pytest.approx(solved[k], abs=1e-10))
            for k, s in enumerate(names)}


def test_importance_matches_the_direct_solution(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 9)
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), rng.choice("UVWXYZ"),
             start + dt.timedelta(hours=rng.randrange(200))) for _ in range(150)]
    rows += rows[:20] + [("d", "End", start), ("e", "V", start), ("e", "Stop", start)]
    pairs = spark.createDataFrame(rows, "user_id string, station string, sked_dep_time timestamp")
    got = {r.station: (r.moves_in, r.moves_out, r.importance)
           for r in journeys.station_importance(pairs).collect()}
    assert got == _importance({r for r in rows if r[0]})
    assert sum(r[2] for r in got.values()) == pytest.approx(1)


def test_importance_without_boardings(spark):
    none = spark.createDataFrame([(None, "U", None)],
                                 "user_id string, station string, sked_dep_time timestamp")
    assert journeys.station_importance(none).collect() == []


def test_importance_on_the_tables(spark, small_tables):
    pairs = queries.ticket_trip_matches(spark, small_tables).where("user_id IS NOT NULL")
    expected = _importance({(r.user_id, r.station, r.sked_dep_time) for r in pairs.collect()})
    got = queries.station_importance(spark, small_tables).collect()
    assert {r.station: tuple(r)[1:] for r in got} == expected
