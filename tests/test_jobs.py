import datetime as dt
import os

import pytest

import frames
from railpulse import queries
from railpulse.plans import issues, refunds
from railpulse.session import fresh_path, local_path, table_path


def _daily(spark, tables):
    return frames.spark_rows(queries.daily_issue_counts(spark, tables))


def test_log_job_writes_days_and_critical_issues(spark, small_tables):
    base = fresh_path(spark, "test-log-job")
    critical = issues.run_log_issue_job(
        spark, table_path(small_tables, "app_logs"), table_path(small_tables, "issue_catalog"),
        f"{base}/daily", f"{base}/critical")
    assert frames.same_rows(frames.spark_rows(critical),
                            frames.spark_rows(queries.persistent_issues(spark, small_tables)))
    written = issues.read_daily_dataset(spark, f"{base}/daily")
    assert frames.same_rows(frames.spark_rows(written), _daily(spark, small_tables))
    folders = os.listdir(local_path(f"{base}/daily"))
    assert "dt_trunc=__HIVE_DEFAULT_PARTITION__" in folders


def test_rerun_replaces_days_and_keeps_other_days(spark, small_tables):
    base = fresh_path(spark, "test-log-rerun")
    args = (spark, table_path(small_tables, "app_logs"), table_path(small_tables, "issue_catalog"),
            f"{base}/daily", f"{base}/critical")
    # An earlier run left a day this input does not produce.
    old = spark.createDataFrame([("Old issue", dt.date(2023, 1, 1), 5)],
                                "issue_name string, dt_trunc date, sum bigint")
    old.write.partitionBy("dt_trunc").parquet(f"{base}/daily")
    issues.run_log_issue_job(*args)
    issues.run_log_issue_job(*args)
    rows = frames.spark_rows(issues.read_daily_dataset(spark, f"{base}/daily"))
    assert frames.same_rows(rows, _daily(spark, small_tables) + [("Old issue", "2023-01-01", 5)])


def test_backfill_replaces_only_its_days(spark, small_tables):
    got = frames.spark_rows(queries.log_issue_backfill(spark, small_tables))
    con = frames.duck(small_tables)
    expected = frames.duck_rows(con, issues.LOG_ISSUE_BACKFILL_SQL)
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_refund_job_writes_both_reports_and_reruns(spark, small_tables):
    base = fresh_path(spark, "test-refund-job")
    args = (spark, table_path(small_tables, "trip_feeds"), table_path(small_tables, "ticket_feeds"),
            f"{base}/passengers", f"{base}/stations")
    refunds.run_refund_report_job(*args)
    written = refunds.run_refund_report_job(*args)
    assert frames.same_rows(frames.spark_rows(written),
                            frames.spark_rows(queries.passenger_refund_report(spark, small_tables)))
    stations = spark.read.json(f"{base}/stations")
    assert stations.count() == queries.station_weekday_report(spark, small_tables).count()
    assert set(refunds.WEEKDAYS) <= set(stations.columns)


@pytest.mark.parametrize("delay", [0.5, 3.0])
def test_a_stopped_run_leaves_no_partial_output(spark, small_tables, delay):
    import threading
    import time

    base = fresh_path(spark, "test-log-stop")
    args = (spark, table_path(small_tables, "app_logs"), table_path(small_tables, "issue_catalog"),
            f"{base}/daily", f"{base}/critical")
    group = f"stop-{delay}"

    def first_run():
        spark.sparkContext.setJobGroup(group, "log job to be stopped", interruptOnCancel=True)
        try:
            issues.run_log_issue_job(*args)
        except Exception:
            pass

    worker = threading.Thread(target=first_run)
    worker.start()
    time.sleep(delay)
    spark.sparkContext.cancelJobGroup(group)
    worker.join()
    critical = issues.run_log_issue_job(*args)
    assert frames.same_rows(frames.spark_rows(issues.read_daily_dataset(spark, f"{base}/daily")),
                            _daily(spark, small_tables))
    assert frames.same_rows(frames.spark_rows(critical),
                            frames.spark_rows(queries.persistent_issues(spark, small_tables)))
