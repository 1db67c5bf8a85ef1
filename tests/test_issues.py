import datetime as dt

import pytest
from pyspark.sql import functions as F

import frames
from railpulse import queries
from railpulse.operators.events import attach_group_min, match_keywords
from railpulse.plans import issues

UTC = dt.timezone.utc
# Made-up issues and messages.
DB = "Ticket printer offline: code P-17 (paper?)..."
UA = "Gate alarm: Forced entry"
CATALOG = [("Ticket printer offline", DB), ("Forced entry", UA),
           ("Replica lag", "Replica lag: 30s behind primary"),
           ("Replica lag spike", "Replica lag spike: [shard 7] behind by 120s?")]
LOG_SCHEMA = "user_id bigint, logs string, dt timestamp"


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "issue_name string, issue_affiliate string")


def daily(spark, rows, catalog):
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    return sorted((tuple(r) for r in issues.daily_issue_counts(logs, catalog).collect()),
                  key=lambda r: (r[0], r[1] is not None, r[1] or dt.date.min))


def test_each_account_counts_once_per_interval_and_day(spark, catalog):
    lag = CATALOG[2][1]
    rows = [(21, f"{lag} / {lag}", ts(2024, 2, 28, 6, 30)), (21, lag, ts(2024, 2, 28, 6, 34)),
            (22, lag, ts(2024, 2, 28, 6, 31)), (22, lag, ts(2024, 2, 29, 6, 31)),
            (23, f"{lag}; {UA}", ts(2024, 2, 29, 7, 0)), (23, "all well", ts(2024, 2, 29, 7, 9))]
    # Account 21 repeats within five minutes; its first line names the signature twice.
    assert daily(spark, rows, catalog) == [
        ("Forced entry", dt.date(2024, 2, 29), 1),
        ("Replica lag", dt.date(2024, 2, 28), 3), ("Replica lag", dt.date(2024, 2, 29), 2)]


def test_name_without_signature_counts_zero_and_can_take_the_slot(spark, catalog):
    rows = [(1, "Ticket printer offline mentioned in passing", ts(2024, 1, 1, 10, 0, 0)),
            (1, DB + " " + DB, ts(2024, 1, 1, 10, 1, 0))]
    assert daily(spark, rows, catalog) == [("Ticket printer offline", dt.date(2024, 1, 1), 0)]


def test_buckets_are_anchored_at_the_first_hit_and_ignore_midnight(spark, catalog):
    t0 = ts(2024, 1, 1, 23, 58, 0)
    rows = [(1, DB, t0),
            (1, DB, t0 + dt.timedelta(seconds=299)),   # same interval as t0
            (1, DB, t0 + dt.timedelta(seconds=300)),   # next interval, next day
            (1, DB, t0 + dt.timedelta(seconds=301)),
            (1, DB, t0 + dt.timedelta(seconds=1000))]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    kept = sorted(r.dt for r in issues.throttled_issue_events(logs, catalog).collect())
    assert [k.astimezone(UTC) for k in kept] == [t0, t0 + dt.timedelta(seconds=300),
                                                  t0 + dt.timedelta(seconds=1000)]
    assert daily(spark, rows, catalog) == [("Ticket printer offline", dt.date(2024, 1, 1), 1),
                                           ("Ticket printer offline", dt.date(2024, 1, 2), 2)]


def test_a_late_line_moves_the_anchor(spark, catalog):
    base = ts(2024, 1, 1, 12, 0, 0)
    on_time = [(1, DB, base), (1, DB, base + dt.timedelta(seconds=240))]
    late = [(1, DB, base - dt.timedelta(seconds=100))]
    assert daily(spark, on_time, catalog)[0][2] == 1
    # With the late line first, base and base+240 fall into different intervals.
    assert daily(spark, on_time + late, catalog)[0][2] == 2


def test_ties_keep_the_smallest_text_and_repeats_change_nothing(spark, catalog):
    t = ts(2024, 3, 3, 8, 0, 0)
    rows = [(5, "b " + DB + DB, t), (5, "a " + DB, t), (5, "a " + DB, t)]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    kept = issues.throttled_issue_events(logs, catalog).collect()
    assert [(r.logs, r.num_occurrence) for r in kept] == [("a " + DB, 1)]
    doubled = spark.createDataFrame(rows * 2, LOG_SCHEMA)
    assert issues.throttled_issue_events(doubled, catalog).collect() == kept


def test_messages_of_one_time_count_by_their_smallest_text(spark, catalog):
    t = ts(2024, 3, 3, 8, 0, 0)
    rows = [(5, "b " + DB + DB, t), (5, "a " + DB, t), (6, "x " + DB, None), (6, "w " + DB + DB, None)]
    assert daily(spark, rows, catalog) == [("Ticket printer offline", None, 2),
                                           ("Ticket printer offline", t.date(), 1)]


def test_incidents_end_after_quiet_time_and_may_mix_issues(spark, catalog):
    t0 = ts(2024, 1, 1, 23, 57, 30)
    at = [t0 + dt.timedelta(seconds=s) for s in (0, 299, 598, 898)]
    rows = [(1, DB, at[0]), (1, UA + DB, at[1]), (1, UA + DB, at[1]), (1, DB, at[2]), (1, UA, at[3]),
            (2, "all well", at[0]), (None, DB, at[0]), (3, DB, None)]
    got = issues.account_incidents(spark.createDataFrame(rows, LOG_SCHEMA), catalog).collect()
    assert sorted((r.user_id, r.start_dt.astimezone(UTC), r.end_dt.astimezone(UTC), r.lines, r.issues)
                  for r in got) == [
        (1, at[0], at[2], 3, ["Forced entry", "Ticket printer offline"]), (1, at[3], at[3], 1, ["Forced entry"])]


def test_unknown_patterns_hide_digits_and_later_lines(spark, catalog):
    t = ts(2024, 1, 1)
    rows = [(1, "door 12 stuck\nat 7", t), (1, "door 12 stuck\nat 8", t), (2, "door 7 stuck", None),
            (2, "door 7 stuck", None), (None, "door x stuck", t), (1, DB, t), (1, "", t), (1, None, t)]
    got = issues.unknown_issue_patterns(spark.createDataFrame(rows, LOG_SCHEMA), catalog).collect()
    assert sorted((r.pattern, r.lines, r.accounts) for r in got) == [
        ("door # stuck", 3, 2), ("door x stuck", 1, 0)]


def test_null_users_drop_out_and_null_times_form_their_own_day(spark, catalog):
    rows = [(None, DB, ts(2024, 1, 1, 1, 0)), (7, DB, None), (7, "b " + DB, None),
            (7, DB, ts(2024, 1, 1, 1, 0)), (None, None, None), (8, "", ts(2024, 1, 1))]
    assert daily(spark, rows, catalog) == [("Ticket printer offline", None, 1),
                                           ("Ticket printer offline", dt.date(2024, 1, 1), 1)]


def test_prefix_names_both_match_and_regex_characters_are_literal(spark, catalog):
    text = "Replica lag spike: [shard 7] behind by 120s? Replica lag: 30s behind primary"
    logs = spark.createDataFrame([(1, text, ts(2024, 1, 1)), (1, "Replica lag spike: [shard 7] behind by 120s!", ts(2024, 1, 2))], LOG_SCHEMA)
    got = sorted((r.issue_name, r.num_occurrence, r.dt.astimezone(UTC).day)
                 for r in issues.issue_matches(logs, catalog).collect())
    assert got == [("Replica lag", 0, 2), ("Replica lag", 1, 1),
                   ("Replica lag spike", 0, 2), ("Replica lag spike", 1, 1)]


def test_top_ranks_keep_ties_and_streaks_need_five_days(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 8)]
    rows = [("A", d, 10) for d in days] + [("B", d, 10) for d in days[:4]]
    rows += [("C", d, 9) for d in days] + [("D", d, 8) for d in days] + [("E", d, 7) for d in days]
    rows += [("B", dt.date(2024, 1, 6), 10), ("B", dt.date(2024, 1, 7), 10)]
    daily_df = spark.createDataFrame(rows, "issue_name string, dt_trunc date, sum bigint")
    top = issues.daily_top_issues(daily_df)
    # A and B tie at rank 1, so C is rank 2 and D rank 3: four rows on a day.
    assert top.where("dt_trunc = '2024-01-01'").count() == 4
    streaks = sorted(tuple(r) for r in issues.persistent_issue_streaks(daily_df).collect())
    assert streaks == [("A", days[0], days[-1], 7), ("C", days[0], days[-1], 7),
                       ("D", days[0], days[-1], 7)]
    # B misses 2024-01-05, so its runs last 4 and 2 days; E is always rank 4.
    names = [r.issue_name for r in issues.persistent_issues(daily_df).collect()]
    assert "B" not in names and "E" not in names


def test_two_runs_give_two_rows(spark):
    d = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    rows = [("A", x, 5) for i, x in enumerate(d) if i != 5]
    daily_df = spark.createDataFrame(rows, "issue_name string, dt_trunc date, sum bigint")
    assert sorted(r.issue_name for r in issues.persistent_issues(daily_df).collect()) == ["A", "A"]


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    logs = queries.log_ingest(spark, small_tables)
    catalog = queries._catalog(spark, small_tables)
    base = frames.spark_rows(issues.daily_issue_counts(logs, catalog))
    shuffled = logs.repartition(13, F.rand(7))
    assert frames.same_rows(frames.spark_rows(issues.daily_issue_counts(shuffled, catalog)), base)
    doubled = logs.union(logs)
    assert frames.same_rows(frames.spark_rows(issues.daily_issue_counts(doubled, catalog)), base)


ORACLES = {
    "log_ingest": issues.LOG_INGEST_SQL,
    "distinct_log_rows": issues.DISTINCT_LOG_ROWS_SQL,
    "issue_matches": issues.ISSUE_MATCHES_SQL,
    "first_issue_times": issues.FIRST_ISSUE_TIMES_SQL,
    "issue_bucket_numbers": issues.ISSUE_BUCKET_NUMBERS_SQL,
    "throttled_issue_events": issues.THROTTLED_ISSUE_EVENTS_SQL,
    "daily_issue_counts": issues.DAILY_ISSUE_COUNTS_SQL,
    "daily_top_issues": issues.DAILY_TOP_ISSUES_SQL,
    "persistent_issue_streaks": issues.PERSISTENT_ISSUE_STREAKS_SQL,
    "persistent_issues": issues.PERSISTENT_ISSUES_SQL,
    "issue_accounts_daily": issues.ISSUE_ACCOUNTS_DAILY_SQL,
    "account_incidents": issues.ACCOUNT_INCIDENTS_SQL,
    "unknown_issue_patterns": issues.UNKNOWN_ISSUE_PATTERNS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = frames.spark_rows(getattr(queries, name)(spark, tables))
    expected = frames.duck_rows(frames.duck(tables), ORACLES[name])
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_too_large_a_catalog_is_refused(spark, catalog):
    logs = spark.createDataFrame([(1, DB, None)], LOG_SCHEMA)
    with pytest.raises(ValueError, match="too many to broadcast"):
        match_keywords(logs, "logs", catalog, "issue_name", max_rows=3)


def test_daily_counts_do_not_depend_on_the_session_zone(spark, small_tables):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = frames.spark_rows(queries.daily_issue_counts(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = frames.duck_rows(frames.duck(small_tables), issues.DAILY_ISSUE_COUNTS_SQL)
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_long_lived_keys_share_one_first_time(spark):
    """A key with rows on many days, null times and a null key part."""
    rows = [("a", ts(2024, 1, d, 5, d)) for d in range(1, 20)] + [("a", None), ("b", None), (None, ts(2024, 1, 1))]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    found = attach_group_min(df, ["k"], "t", "first").collect()
    assert len(found) == 21
    assert {(r.k, r["first"] and r["first"].astimezone(UTC)) for r in found} == {
        ("a", ts(2024, 1, 1, 5, 1)), ("b", None)}
