import datetime as dt

import frames
from pyspark.sql import functions as F
from railpulse import queries
from railpulse.plans import issues
from railpulse.session import fresh_path, table_path
from railpulse.sources.logs import read_catalog
from railpulse.sources.readers import scan_parquet
from railpulse.streaming import issues as issue_stream
from railpulse.streaming import refunds as refund_stream


def test_issue_stream_resumes_and_counts_late_lines_once(spark, small_tables):
    base = fresh_path(spark, "test-issue-stream")
    catalog = read_catalog(spark, table_path(small_tables, "issue_catalog"))
    raw = scan_parquet(spark, table_path(small_tables, "app_logs"))
    # The second wave holds late lines for accounts already seen in the first.
    early, late = raw.randomSplit([0.6, 0.4], seed=3)
    source = f"{base}/source"
    for wave in (early, late, late):
        wave.write.mode("append").parquet(source)
        query = issue_stream.start_issue_count_stream(
            spark, issue_stream.read_log_stream(spark, source), catalog,
            f"{base}/state", f"{base}/daily", f"{base}/checkpoint", parts=8)
        query.awaitTermination()
    got = frames.spark_rows(issue_stream.current_issue_counts(spark, f"{base}/daily"))
    # The late wave arrived twice: repeats of input rows change nothing.
    assert frames.same_rows(got, frames.spark_rows(queries.daily_issue_counts(spark, small_tables)))
    streaks = frames.spark_rows(issue_stream.current_persistent_issues(spark, f"{base}/daily"))
    assert frames.same_rows(streaks, frames.spark_rows(queries.persistent_issues(spark, small_tables)))


def test_refund_streams_equal_the_batch_results(spark, small_tables):
    base = fresh_path(spark, "test-refund-stream")
    trips = queries.trip_records(spark, small_tables)
    calls = refund_stream.stage_trip_calls(spark, trips, f"{base}/calls")
    docs = scan_parquet(spark, table_path(small_tables, "ticket_feeds"))
    source = f"{base}/source"
    for wave in docs.randomSplit([0.5, 0.5], seed=5):
        wave.write.mode("append").parquet(source)
        for start, out in [(refund_stream.start_refund_stream, "refunds"),
                           (refund_stream.start_station_stream, "partials")]:
            q = start(refund_stream.read_ticket_stream(spark, source), calls,
                      f"{base}/{out}", f"{base}/checkpoint-{out}")
            q.awaitTermination()
    got = frames.spark_rows(refund_stream.streamed_refunds(spark, f"{base}/refunds"))
    assert frames.same_rows(got, frames.spark_rows(queries.ticket_refunds(spark, small_tables)))
    metrics = frames.spark_rows(refund_stream.current_station_metrics(spark, f"{base}/partials"))
    assert frames.same_rows(metrics,
                            frames.spark_rows(queries.station_weekday_metrics(spark, small_tables)))


def test_collapsed_matches_keep_the_smallest_text_per_instant(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
    m = spark.createDataFrame([(1, "X", t, "b", 2), (1, "X", t, "a", 0), (None, "X", t, "a", 1)],
                              "user_id bigint, issue_name string, dt timestamp, logs string, num_occurrence int")
    assert [(r.logs, r.num_occurrence) for r in issue_stream.collapse_matches(m).collect()] == [("a", 0)]
    assert issues.THROTTLE_SECONDS == 300


def test_replaying_a_batch_changes_nothing(spark, small_tables):
    base = fresh_path(spark, "test-issue-replay")
    logs = queries.log_ingest(spark, small_tables)
    catalog = read_catalog(spark, table_path(small_tables, "issue_catalog"))
    matches = issues_match(logs, catalog)
    state = issue_stream.IssueStreamState(f"{base}/state", f"{base}/daily", parts=4)
    waves = matches.randomSplit([0.5, 0.3, 0.2], seed=9)
    state.process(waves[0], 0)
    state.process(waves[1], 1)
    state.process(waves[1], 1)   # the same batch again, as after a failure
    state.process(waves[2].limit(0), 2)   # a batch in which no line matched
    state.process(waves[2], 3)
    got = frames.spark_rows(issue_stream.current_issue_counts(spark, f"{base}/daily"))
    assert frames.same_rows(got, frames.spark_rows(queries.daily_issue_counts(spark, small_tables)))


def test_text_is_stored_once_and_settles_times_that_batches_share(spark):
    state = issue_stream.IssueStreamState(*[fresh_path(spark, f"test-texts-{d}") for d in ("state", "daily")])
    t = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
    totals = []
    for batch_id, (text, count) in enumerate([("b", 2), ("a", 5), ("c", 9)]):
        state.process(spark.createDataFrame(
            [(1, "X", t, text, count), (2, "X", None, text, count)],
            "user_id bigint, issue_name string, dt timestamp, logs string, num_occurrence int"), batch_id)
        daily = issue_stream.current_issue_counts(spark, state.daily_dir)
        totals.append({r["dt_trunc"]: r["sum"] for r in daily.collect()})
    # The smallest text of a time counts, whichever batch brings it.
    assert totals == [{t.date(): n, None: n} for n in (2, 5, 5)]
    for folder in (state.matches_dir, state.kept_dir):
        assert "logs" not in spark.read.parquet(folder).columns


def issues_match(logs, catalog):
    from railpulse.operators.events import match_issues

    return match_issues(logs, catalog)


def test_replayed_station_batch_is_not_counted_twice(spark, small_tables):
    from railpulse.plans import refunds

    base = fresh_path(spark, "test-station-replay")
    pairs = refunds.priced_pairs(queries.trip_records(spark, small_tables),
                                 queries.ticket_records(spark, small_tables))
    store = refund_stream.partials_writer(f"{base}/partials")
    first, second = pairs.randomSplit([0.5, 0.5], seed=4)
    store(first, 0)
    store(second, 1)
    store(second, 1)
    got = frames.spark_rows(refund_stream.current_station_metrics(spark, f"{base}/partials"))
    assert frames.same_rows(got, frames.spark_rows(queries.station_weekday_metrics(spark, small_tables)))


def test_readers_skip_an_unfinished_snapshot(spark):
    base = fresh_path(spark, "test-snapshots")
    day = dt.date(2024, 1, 1)
    for batch, total in [(0, 1), (1, 2)]:
        spark.createDataFrame([("X", day, total)], issue_stream.DAILY_SNAPSHOT_SCHEMA).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", str(batch == 0).lower()).parquet(
            f"{base}/batch_id={batch}")
    assert [r["sum"] for r in issue_stream.current_issue_counts(spark, base).collect()] == [1]


def test_deliveries_in_any_division_equal_a_full_count(spark, data_root):
    tables = f"{data_root}/odd"
    expected = frames.spark_rows(queries.daily_issue_counts(spark, tables))
    got = frames.spark_rows(queries.log_issue_daily_incremental(spark, tables))
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_two_feeds_in_any_order_equal_the_batch_result(spark, small_tables):
    base = fresh_path(spark, "test-two-feeds")
    tables = {name: spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(4).cache()
              for name in ("trip_feeds", "ticket_feeds")}
    even = F.crc32(F.coalesce("date", F.lit("")).cast("binary")) % 2 == 0
    # Tickets come before their calls and after them, and the last delivery is sent once more.
    deliveries = [("ticket_feeds", even), ("trip_feeds", even), ("trip_feeds", ~even),
                  ("ticket_feeds", ~even), ("ticket_feeds", ~even)]
    for name, table in tables.items():
        table.limit(0).write.parquet(f"{base}/{name}")
    for name, part in deliveries:
        tables[name].where(part).write.mode("append").parquet(f"{base}/{name}")
        refund_stream.start_two_feed_stream(
            refund_stream.read_trip_stream(spark, f"{base}/trip_feeds", 100),
            refund_stream.read_ticket_stream(spark, f"{base}/ticket_feeds", 100),
            f"{base}/outcomes", f"{base}/checkpoint").awaitTermination()
    got = frames.spark_rows(refund_stream.ticket_outcomes(spark, f"{base}/outcomes"))
    expected = frames.duck_rows(frames.duck(small_tables), refund_stream.TICKET_OUTCOMES_SQL)
    assert {row[7] for row in got} == {True, False}
    assert frames.same_rows(got, expected), frames.diff(got, expected)
