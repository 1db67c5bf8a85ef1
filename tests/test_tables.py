import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import frames
from railpulse import queries
from railpulse.operators.ranking import exact_quantiles, frequency_index
from railpulse.operators.tables import (
    date_spine,
    difference,
    drop_null_rows,
    lump_rare_values,
    pivot_sum,
    rename_columns,
    select_columns,
    symmetric_difference,
    top_values,
)
from railpulse.plans import refunds, tickets
from railpulse.plans.tickets import quantile_buckets, quantile_summary


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v bigint")


def test_difference_keeps_repeats_and_removes_every_match(spark):
    a, b = ints(spark, [1, 1, 2, 2, 3, None, None]), ints(spark, [2, None])
    assert Counter(r.v for r in difference(a, b).collect()) == Counter([1, 1, 3])
    a, b = ints(spark, [70, 10, 10, 40]), ints(spark, [40, 90])
    assert sorted(r.v for r in symmetric_difference(a, b).collect()) == [10, 10, 70, 90]


def test_quantiles_stay_within_a_hundredth_of_the_ranks(spark):
    for n, bins in ((80, 4), (50, 10), (997, 10)):
        df = spark.range(n).select((F.col("id") * 3.0).alias("x")).repartition(4)
        probs = [k / bins for k in range(bins + 1)]
        for row in quantile_summary(df, "x", probs).collect():
            assert abs(row.x / 3 + 1 - row.probability * n) <= max(1, 0.01 * n)
        sizes = Counter(r.bucket for r in quantile_buckets(df, "x", bins).collect())
        assert len(sizes) == bins and all(abs(c - n / bins) <= 2 + 0.02 * n for c in sizes.values())


def test_exact_quantiles_follow_the_rank_rule(spark):
    values = [5.0, 1.0, 3.0, 3.0, 9.0, None, 7.0, 2.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    xs = sorted(v for v in values if v is not None)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    import math
    expected = [xs[max(1, math.ceil(p * len(xs))) - 1] for p in probs]
    got = [r.x for r in exact_quantiles(df, "x", probs).orderBy("probability").collect()]
    assert got == expected


def test_quantile_buckets_merge_repeated_splits(spark):
    df = spark.createDataFrame([(float(v),) for v in [1] * 50 + list(range(2, 52))] + [(None,)],
                               "x double")
    rows = quantile_buckets(df, "x", 10).collect()
    pairs = sorted((r.x, r.bucket) for r in rows if r.x is not None)
    assert all(b1 <= b2 for (_, b1), (_, b2) in zip(pairs, pairs[1:]))
    assert [r.bucket for r in rows if r.x is None] == [None]
    assert pairs[-1][1] == max(b for _, b in pairs)


def test_top_values_and_lumping(spark):
    colours = spark.createDataFrame([(c,) for c in ["red"] * 3 + ["tan"] * 2 + ["sky", None]], "c string")
    assert [tuple(r) for r in top_values(colours, "c", 2).collect()] == [("red", 3), ("tan", 2)]
    lumped = Counter(r.c for r in lump_rare_values(colours, "c", 2).collect())
    assert lumped == Counter({"red": 3, "tan": 2, "Other": 2})


def test_date_spine_spans_a_leap_day(spark):
    df = spark.createDataFrame([("2024-02-27", "2024-03-02")], "first string, last string")
    assert [r.day.day for r in date_spine(df, "first", "last").orderBy("day").collect()] == [
        27, 28, 29, 1, 2]


def test_null_rows_rename_and_select(spark):
    df = spark.createDataFrame([("a", 1.5, None), ("b", None, "x"), ("c", float("nan"), "y")],
                               "k string, fare double, note string")
    kept = select_columns(drop_null_rows(df, ["fare"]), ["note", "k"])
    assert sorted(map(tuple, kept.collect()), key=str) == [("y", "c"), (None, "a")]
    assert rename_columns(df, {"K": "key", "key": "id", "absent": "z"}).columns == ["id", "fare", "note"]


def test_pivot_sum(spark):
    rows = [("n", 1, "bus", 2), ("n", 1, "bus", 5), ("n", 1, "tram", 1), ("s", 1, "tram", None),
            ("s", 2, "ferry", 9)]
    df = spark.createDataFrame(rows, "area string, week int, mode string, trips int")
    wide = pivot_sum(df, ["area", "week"], "mode", "trips", ["bus", "tram"])
    assert {(r.area, r.week): (r.bus, r.tram) for r in wide.collect()} == {
        ("n", 1): (7, 1), ("s", 1): (None, None), ("s", 2): (None, None)}


def test_frequency_index_breaks_ties_by_binary_text(spark):
    df = spark.createDataFrame([(v,) for v in ["9", "10", "10", "b", "a", "9", None]], "u string")
    got = {r.u: r.idx for r in frequency_index(df.repartition(3), "u", "idx").collect()}
    assert got == {"10": 0.0, "9": 1.0, "a": 2.0, "b": 3.0}


def test_service_day_spine_is_reproducible(spark, small_tables):
    first = queries.service_day_spine(spark, small_tables).collect()
    again = queries.service_day_spine(spark, small_tables).repartition(5).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    days = sorted(r.day for r in first)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(0.0 <= r.rnd < 1.0 for r in first)
    by_day = sorted(first, key=lambda r: r.day)
    assert all(a.row_id < b.row_id for a, b in zip(by_day, by_day[1:]))
    trip_days = [r.date for r in queries.trip_records(spark, small_tables).collect() if r.date]
    assert (days[0], days[-1]) == (min(trip_days), max(trip_days))


def _title(s):
    out, prev = [], True
    for ch in s:
        out.append(ch.upper() if prev else ch.lower())
        prev = ch.isspace()
    return "".join(out)


def _fill(s):
    t = s.replace(" ", "")
    if not t:
        return s
    c = Counter(t)
    return s.replace(" ", min(c, key=lambda ch: (c[ch], t.index(ch))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_helpers_match_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    records = queries.ticket_records(spark, tables).select("full_name", "price").collect()
    priced = sorted(str(r.full_name) for r in queries.priced_tickets(spark, tables).collect())
    assert priced == sorted(str(_title(r.full_name)) if r.full_name is not None else "None"
                            for r in records if r.price is not None)
    filled = {r.full_name: r.filled for r in queries.name_space_fill(spark, tables).collect()}
    assert filled == {n: _fill(n) for n in {r.full_name for r in records if r.full_name is not None}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    prices = sorted(r.price for r in queries.ticket_records(spark, tables).collect()
                    if r.price is not None)
    n = len(prices)
    for r in queries.ticket_price_quantiles(spark, tables).collect():
        if r.probability in (0.0, 1.0):
            assert r.price == (prices[0] if r.probability == 0.0 else prices[-1])
        ranks = [i + 1 for i, x in enumerate(prices) if x == r.price]
        assert any(abs(k - r.probability * n) <= 0.01 * n for k in ranks)


ORACLES = {
    "passenger_difference": tickets.PASSENGER_DIFFERENCE_SQL,
    "passenger_symmetric_difference": tickets.PASSENGER_SYMMETRIC_DIFFERENCE_SQL,
    "ticket_price_quantiles_exact": tickets.TICKET_PRICE_QUANTILES_EXACT_SQL,
    "top_stations": tickets.TOP_STATIONS_SQL,
    "lump_rare_stations": tickets.LUMP_RARE_STATIONS_SQL,
    "class_revenue_pivot": tickets.CLASS_REVENUE_PIVOT_SQL,
    "priced_tickets": tickets.PRICED_TICKETS_SQL,
    "name_space_fill": tickets.NAME_SPACE_FILL_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = frames.spark_rows(getattr(queries, name)(spark, tables))
    sql = tickets.oracle(ORACLES[name], refunds.TICKET_RECORDS_SQL)
    expected = frames.duck_rows(frames.duck(tables), sql)
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_spine_of_dates_handles_a_single_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 1))], "s date, e date")
    assert [r.day for r in date_spine(df, "s", "e").collect()] == [dt.date(2024, 1, 1)]
