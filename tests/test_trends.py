"""Change points, orders of issues, return times and account ranges against brute force."""

import datetime as dt
import math
import random
from itertools import combinations, product

import numpy as np
import pytest

from railpulse.plans import trends

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _plain_runs(levels, penalty):
    n = len(levels)
    v = np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0

    def cost(starts):
        runs = [levels[a:b] for a, b in zip(starts, [*starts[1:], n], strict=True)]
        spread = sum(((run - run.mean()) ** 2).sum() for run in runs)
        return round(float(spread + len(runs) * penalty * v * math.log(n)), 6), len(runs), starts

    return min(cost([0, *inner]) for k in range(n) for inner in combinations(range(1, n), k))[2]


@pytest.mark.parametrize("penalty", [0.3, 3.0])
def test_runs_cost_least(penalty):
    rng = np.random.default_rng(6)
    for _ in range(60):
        levels = rng.integers(0, 3, size=rng.integers(1, 10)) + rng.integers(0, 2) * np.float64(9)
        assert trends.best_runs(levels, penalty) == _plain_runs(np.asarray(levels, float), penalty)
    assert trends.best_runs(np.array([5.0] * 20 + [50.0] * 20 + [5.0, 6.0] * 10)) == [0, 20, 40]


def test_change_points_cover_all_days(spark):
    day = dt.date(2024, 3, 1)
    rows = [("a", day + dt.timedelta(k), 10 if k < 15 else 90) for k in range(30) if k != 3]
    rows += [("b", day + dt.timedelta(29), 4), ("b", None, 7)]
    found = trends.issue_change_points(spark.createDataFrame(
        rows, "issue_name string, dt_trunc date, sum long")).orderBy("issue_name", "start_day").collect()
    assert [(r.start_day.day, r.end_day.day) for r in found if r.issue_name == "a"] == [(1, 15), (16, 30)]
    assert found[1].level == 90
    runs = [r for r in found if r.issue_name == "b"]
    assert (runs[0].start_day, runs[-1].end_day) == (day, day + dt.timedelta(29))


def test_orders_match_brute_force(spark):
    rng = random.Random(3)
    accounts = {k: [sorted(rng.sample("abc", rng.randrange(1, 3))) for _ in range(rng.randrange(1, 6))]
                for k in range(20)}
    rows = [(k, START + dt.timedelta(hours=n), issues)
            for k, incidents in accounts.items() for n, issues in enumerate(incidents)]
    found = trends.issue_sequences(spark.createDataFrame(
        rows, "user_id long, start_dt timestamp, issues array<string>"), 0.2).collect()

    def shows(incidents, order):
        rest = iter(incidents)
        return all(any(name in issues for issues in rest) for name in order)

    expected = {}
    for size in range(2, 6):
        for order in product("abc", repeat=size):
            n = sum(shows(incidents, order) for incidents in accounts.values())
            if n >= 4:
                expected[order] = n
    assert len(found) == len(expected)
    assert {tuple(r.issues): r.accounts for r in found} == expected


def _matches(spark, rows):
    return spark.createDataFrame([(user, name, START + dt.timedelta(seconds=s) if s is not None else None)
                                  for user, name, s in rows],
                                 "user_id long, issue_name string, dt timestamp")


def test_return_times_match_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.choice([1, 2, 3, 4, None]), "i", rng.choice([rng.randrange(40) * 100_000,
                                                              rng.randrange(3000), None]))
            for _ in range(80)] + [(5, "once", 100)]
    latest = 5_000_000
    logs = _matches(spark, [(None, "", latest), (None, "", None)])
    found = {(r.issue_name, r.days): tuple(r)[2:]
             for r in trends.issue_return_times(_matches(spark, rows), logs).collect()}
    for name in ("i", "once"):
        spells = []
        for user in range(1, 6):
            times = sorted({s for u, n, s in rows if (u, n) == (user, name) and s is not None})
            spells += [(b - a, True) for a, b in zip(times, times[1:], strict=False) if b - a >= 300]
            spells += [(latest - times[-1], False)] if times else []
        for days in (1, 7, 28):
            share = 1.0
            for d in {d for d, back in spells if back and d <= days * 86400}:
                share *= 1 - spells.count((d, True)) / sum(length >= d for length, _ in spells)
            assert found[name, days] == (len(spells), sum(b for _, b in spells), pytest.approx(share))


def test_accounts_in_ranges(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(3000), "i", rng.randrange(12) * 86400 + 5) for _ in range(9000)]
    rows += [(1, "i", 50 * 86400), (None, "i", 5), (2, "i", None)]
    sketches = trends.daily_account_sketches(_matches(spark, rows))
    found = {r.day: r for r in trends.accounts_in_ranges(sketches, (1, 7, 60)).collect()}
    assert len(found) == 51
    for k in range(51):
        row = found[START.date() + dt.timedelta(k)]
        for width in (1, 7, 60):
            exact = len({u for u, _, s in rows if u is not None and s is not None
                         and k - width < s // 86400 <= k})
            assert row[f"accounts_{width}"] == pytest.approx(exact, rel=0.05)


def test_delays_in_range(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(6000):
        day, delay = rng.choice([*range(10), 45]), rng.choice([rng.randrange(-5, 200) * 60, None])
        arrival = START + dt.timedelta(days=day)
        rows.append((rng.choice(["A", "A", "a", None]), arrival.date() if rng.random() < 0.98 else None,
                     arrival, None if delay is None else arrival + dt.timedelta(seconds=delay)))
    calls = spark.createDataFrame(
        rows, "station string, date date, sked_arr_time timestamp, act_arr_time timestamp")
    found = {(r.station, r.day): r
             for r in trends.delays_in_range(trends.daily_delay_sketches(calls)).collect()}
    assert len(found) == 2 * 46
    for (station, day), row in found.items():
        delays = sorted((real - due).total_seconds() / 60 for name, date, due, real in rows
                        if name == station and date and real and 0 <= (day - date).days < 28)
        n = len(delays)
        assert row.calls == n
        for p, value in ((0.5, row.median_min), (0.9, row.p90_min)):
            ranks = [k for k, d in enumerate(delays, 1) if d == value]
            assert not n and value is None or (
                ranks[0] <= p * n + 0.01 * n + 1 and ranks[-1] >= p * n - 0.01 * n - 1)
