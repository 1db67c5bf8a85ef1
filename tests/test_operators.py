import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

import frames
from railpulse.functions import contains_text, shift_days, to_day
from railpulse.operators.events import first_per_group, number_rows
from railpulse.operators.tables import (
    case_column,
    dedup_rows,
    distinct_count,
    distinct_count_by_class,
    group_aggregate,
    join_on_keys,
    pivot_metrics,
    random_column,
    row_ids,
    sum_once,
    union_all,
)
from railpulse.plans import issues, model, refunds
from railpulse.session import fresh_path, local_path
from railpulse.sources.readers import (
    lookup_table,
    range_table,
    scan_csv,
    scan_json_lines,
    scan_json_nested,
)
from railpulse.sources.sinks import write_json, write_partitioned

# Names, ids and messages below are made up for the tests.
ROWS = [("a", "VIP", 1, 10.0), ("a", "VIP", 1, 12.0), ("b", "ECONOM", 1, 5.0),
        ("b", "VIP", 2, None), (None, "ECONOM", 2, 7.0), ("c", "vip", 2, 1.0)]
SCHEMA = "user string, class string, grp int, price double"


@pytest.fixture(scope="module")
def tickets(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_grouping_helpers(spark, tickets):
    agg = {r.grp: (r.n, r.total) for r in group_aggregate(
        tickets, ["grp"], {"n": F.count(F.lit(1)), "total": F.sum("price")}).collect()}
    assert agg == {1: (3, 27.0), 2: (3, 8.0)}
    once = {r.user: (r.price, r.refund) for r in sum_once(
        tickets.withColumn("refund", F.lit(1.0)), ["user"], "price", "refund").collect()}
    assert once["a"] == (10.0, 2.0) and once["b"] == (5.0, 2.0)
    assert {r.grp: r.cnt for r in distinct_count(tickets, ["grp"], "user").collect()} == {1: 2, 2: 2}
    by_class = {r.grp: (r.vip_cnt, r.econom_cnt) for r in distinct_count_by_class(
        tickets, ["grp"], "user", "class", ["VIP", "ECONOM"]).collect()}
    assert by_class == {1: (1, 1), 2: (1, 0)}


def test_pivot_of_structs(spark, tickets):
    cell = F.struct(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))
    wide = pivot_metrics(tickets, ["grp"], "class", cell, ["VIP", "ECONOM"]).orderBy("grp").collect()
    assert tuple(wide[0].VIP) == (2, 22.0) and tuple(wide[1].ECONOM) == (1, 7.0)


def test_rows_numbering_first_rows_and_dedup(spark, tickets):
    numbered = number_rows(tickets, ["user"], [F.col("price").asc_nulls_last()])
    assert sorted((r.user, r.price, r.rn) for r in numbered.collect() if r.user == "a") == [
        ("a", 10.0, 1), ("a", 12.0, 2)]
    firsts = {r.user: r.price for r in first_per_group(tickets, ["user"], ["price"]).collect()}
    assert firsts == {"a": 10.0, "b": None, None: 7.0, "c": 1.0}
    assert dedup_rows(union_all(tickets, tickets)).count() == len(ROWS)


def test_case_column_keys_and_ids(spark, tickets):
    cased = case_column(tickets, "tier", [(F.col("price") >= 10, F.lit("high")),
                                           (F.col("class").isin("VIP"), F.lit("vip"))],
                        F.lit("other"))
    assert [r.tier for r in cased.orderBy("user", "price").collect()] == [
        "other", "high", "high", "vip", "other", "other"]
    ids = row_ids(tickets, "rid").collect()
    assert len({r.rid for r in ids}) == len(ROWS)
    seeded = random_column(tickets, "u", seed=7, key=["user", "price"])
    first = [r.u for r in seeded.orderBy("user", "price").collect()]
    second = [r.u for r in random_column(tickets.repartition(4), "u", seed=7, key=["user", "price"])
              .orderBy("user", "price").collect()]
    assert first == second and all(0 <= u < 1 for u in first)


def test_small_tables_and_joins(spark):
    dim = lookup_table(spark, [(1, "one"), (2, "two")], "grp int, name string")
    nums = range_table(spark, 4).withColumn("grp", F.col("id").cast("int"))
    assert sorted(r.name for r in join_on_keys(nums, dim, ["grp"]).collect()) == ["one", "two"]
    days = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 0), "2024-02-28", 2, "abc")],
                                 "ts timestamp, d string, n int, t string")
    row = days.select(to_day("d").alias("day"), shift_days(to_day("d"), "n").alias("later"),
                      contains_text("t", F.lit("b")).alias("has")).first()
    assert (row.day, row.later, row.has) == (dt.date(2024, 2, 28), dt.date(2024, 3, 1), True)


def test_log_job_from_semicolon_csv(spark, tmp_path):
    t0 = dt.datetime(2024, 5, 14, 8, 20, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    sig = "Door relay stuck: bank B7"
    lines = ["user_id;logs;dt"]
    for day in range(7):
        for minute in (0, 1, 4, 8):
            when = (t0 + dt.timedelta(days=day, minutes=minute)).isoformat()
            lines.append(f'1;"{sig} {sig}; retry";{when}')
    lines.append('2;"Axle counter silent: unit 31";2024-05-14T08:00:00+01:00')
    csv = tmp_path / "log.csv"
    csv.write_text("\n".join(lines) + "\n")
    catalog_dir = fresh_path(spark, "test-catalog")
    lookup_table(spark, [("Door relay stuck", sig), ("Axle counter silent", "Axle counter silent: unit 31")],
                 "issue_name string, issue_affiliate string").write.parquet(catalog_dir)
    base = fresh_path(spark, "test-csv-job")
    critical = issues.run_log_issue_job(spark, str(csv), catalog_dir, f"{base}/daily",
                                        f"{base}/critical", logs_format="csv")
    daily = {(r.issue_name, r.dt_trunc): r.sum for r in
             issues.read_daily_dataset(spark, f"{base}/daily").collect()}
    # Two kept lines a day (minutes 0 and 8), two signatures each.
    assert daily[("Door relay stuck", dt.date(2024, 5, 14))] == 4
    assert daily[("Axle counter silent", dt.date(2024, 5, 14))] == 1
    assert [r.issue_name for r in critical.collect()] == ["Door relay stuck"]
    assert scan_csv(spark, str(csv)).count() == len(lines) - 1


def test_refund_job_from_multiline_json(spark, tmp_path):
    from test_refunds import SAMPLE_TICKETS, SAMPLE_TRIPS

    trip_fields = ["station", "platform", "train_no", "sked_dep_time", "sked_arr_time",
                   "act_dep_time", "act_arr_time"]
    ticket_fields = ["user_id", "full_name", "station", "platform", "sked_dep_time", "class", "price"]

    def docs(rows, key, fields):
        return [{"date": d, key: None if items is None else [dict(zip(fields, it)) for it in items]}
                for d, items in rows]

    (tmp_path / "trips").mkdir()
    (tmp_path / "users").mkdir()
    (tmp_path / "trips" / "trips.json").write_text(json.dumps(docs(SAMPLE_TRIPS, "trips", trip_fields), indent=2))
    (tmp_path / "users" / "users.json").write_text(json.dumps(docs(SAMPLE_TICKETS, "users", ticket_fields), indent=2))
    base = fresh_path(spark, "test-json-job")
    written = refunds.run_refund_report_job(
        spark, str(tmp_path / "trips"), str(tmp_path / "users"), f"{base}/passengers",
        f"{base}/stations", feeds_format="json")
    got = {(r.user_id, r.trip_id.split("|")[0]): round(r.reimbursement_for_delay_total, 6)
           for r in written.collect()}
    assert got[("71", "R9")] == 310.0 and len(got) == 4
    nested = scan_json_nested(spark, str(tmp_path / "trips"), "date string, trips array<struct<station:string>>")
    assert nested.count() == len(SAMPLE_TRIPS)
    station_rows = scan_json_lines(spark, f"{base}/stations").collect()
    assert {r.station for r in station_rows} == {"Elm Halt", "Oak Park"}


def test_partitioned_and_json_writers(spark, tickets):
    base = fresh_path(spark, "test-writers")
    write_partitioned(tickets, f"{base}/by_grp", "grp", files=2)
    folders = sorted(n for n in os.listdir(local_path(f"{base}/by_grp")) if not n.startswith(("_", ".")))
    assert folders == ["grp=1", "grp=2"]
    write_json(tickets, f"{base}/json")
    back = scan_json_lines(spark, f"{base}/json", SCHEMA)
    assert frames.same_rows(frames.spark_rows(back), frames.spark_rows(tickets))


def test_feature_helpers(spark):
    rows = spark.createDataFrame([("u1", "t1", 1.0), ("u1", "t2", 2.0), ("u2", "t2", 3.0)],
                                 "user_id string, trip_id string, price double")
    feats = model.prepare_features(rows, ["user_id", "trip_id"], ["price"]).collect()
    vectors = sorted((r.user_id, r.trip_id, tuple(r.features.toArray())) for r in feats)
    assert vectors == [("u1", "t1", (0.0, 1.0, 1.0)), ("u1", "t2", (0.0, 0.0, 2.0)),
                       ("u2", "t2", (1.0, 0.0, 3.0))]
