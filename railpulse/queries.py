"""Named queries over a folder of tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (``app_logs.parquet``,
``issue_catalog.parquet``, ``trip_feeds.parquet``, ``ticket_feeds.parquet``,
``key_registry.parquet``).  Every function returns a lazy DataFrame, except
the jobs, which write their outputs below the session's shared checkpoint
folder and return what they wrote.

* Log issues: ``log_ingest``, ``distinct_log_rows``, ``issue_matches``,
  ``first_issue_times``, ``issue_bucket_numbers``, ``throttled_issue_events``,
  ``daily_issue_counts``, ``issue_accounts_daily``, ``daily_top_issues``,
  ``persistent_issue_streaks``, ``persistent_issues``, ``account_incidents``,
  ``unknown_issue_patterns``; jobs ``log_issue_job``,
  ``log_issue_job_rerun``, ``log_issue_backfill`` and ``log_issue_daily_incremental``.
* Delay refunds: ``trip_records``, ``ticket_records``, ``trip_delays``,
  ``ticket_trip_matches``, ``ticket_refunds``, ``passenger_refund_report``,
  ``refund_report_range``, ``report_column_rename``, ``station_weekday_metrics``,
  ``station_weekday_report``, ``station_weekday_report_discovered``,
  ``station_punctuality``, ``refund_by_train``, ``unmatched_ticket_audit``,
  ``station_importance``; jobs ``refund_report_job``, ``recovered_refund_job`` and
  ``feed_intake_job``.
* Ticket and trip helpers: ``passenger_difference``,
  ``passenger_symmetric_difference``, ``ticket_price_quantiles``,
  ``ticket_price_quantiles_exact``, ``ticket_price_buckets``, ``top_stations``,
  ``lump_rare_stations``, ``service_day_spine``, ``priced_tickets``,
  ``class_revenue_pivot``, ``name_space_fill``.
* Refund model: ``passenger_index``, ``trip_index``, ``refund_features``,
  ``refund_model_fit``, ``refund_predictions``, ``refund_model_metrics``,
  ``refund_model_holdout``; job ``refund_model_job``.

Some functions run small jobs while they build their plan (size checks,
checkpoints of statistics that the plan reads twice).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.time import utc_day
from railpulse.operators.tables import rename_columns
from railpulse.plans import intake, issues, journeys, model, refunds, stations, tickets, trends
from railpulse.session import fresh_path, table_path
from railpulse.sources import feeds
from railpulse.sources.logs import distinct_logs, read_catalog, read_logs
from railpulse.streaming.issues import run_log_delivery


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_logs(spark, table_path(tables_dir, "app_logs"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(tables_dir, "issue_catalog"))


# -- log issues ----------------------------------------------------------------


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _logs(spark, tables_dir)


def distinct_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_logs(_logs(spark, tables_dir))


def issue_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.issue_matches(_logs(spark, tables_dir), _catalog(spark, tables_dir))


def first_issue_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.first_issue_times(_logs(spark, tables_dir), _catalog(spark, tables_dir))


def issue_bucket_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.issue_bucket_numbers(_logs(spark, tables_dir), _catalog(spark, tables_dir))


def throttled_issue_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.throttled_issue_events(_logs(spark, tables_dir), _catalog(spark, tables_dir))


def daily_issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.daily_issue_counts(_logs(spark, tables_dir), _catalog(spark, tables_dir))


def daily_top_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.daily_top_issues(daily_issue_counts(spark, tables_dir))


def persistent_issue_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.persistent_issue_streaks(daily_issue_counts(spark, tables_dir))


def persistent_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.persistent_issues(daily_issue_counts(spark, tables_dir))


def issue_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.issue_accounts_daily(
        issues.throttled_instants(_logs(spark, tables_dir), _catalog(spark, tables_dir)))


def account_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.account_incidents(_logs(spark, tables_dir), _catalog(spark, tables_dir))


def unknown_issue_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues.unknown_issue_patterns(_logs(spark, tables_dir), _catalog(spark, tables_dir))


def issue_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.issue_change_points(daily_issue_counts(spark, tables_dir))


def issue_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.issue_sequences(account_incidents(spark, tables_dir))


def issue_return_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.issue_return_times(issue_matches(spark, tables_dir), _logs(spark, tables_dir))


def accounts_affected_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a sketch per issue and day, then answers all ranges from what is stored."""
    stored = fresh_path(spark, "issue-accounts")
    trends.daily_account_sketches(issue_matches(spark, tables_dir)).write.parquet(stored)
    return trends.accounts_in_ranges(spark.read.parquet(stored))


def _log_job_paths(spark: SparkSession) -> tuple[str, str]:
    base = fresh_path(spark, "log-job")
    return f"{base}/daily_issues", f"{base}/critical_issues"


def log_issue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log job into a fresh output location; returns the critical issues written."""
    daily_path, critical_path = _log_job_paths(spark)
    return issues.run_log_issue_job(
        spark, table_path(tables_dir, "app_logs"), table_path(tables_dir, "issue_catalog"),
        daily_path, critical_path)


def log_issue_job_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log job run twice into one location; returns the daily dataset afterwards."""
    daily_path, critical_path = _log_job_paths(spark)
    args = (spark, table_path(tables_dir, "app_logs"), table_path(tables_dir, "issue_catalog"),
            daily_path, critical_path)
    issues.run_log_issue_job(*args)
    issues.run_log_issue_job(*args)
    return issues.read_daily_dataset(spark, daily_path)


BACKFILL_DAYS = (_dt.date(2024, 4, 1), _dt.date(2024, 4, 7))


def log_issue_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full run, then a re-run for one week of days; returns the daily dataset."""
    daily_path, critical_path = _log_job_paths(spark)
    args = (spark, table_path(tables_dir, "app_logs"), table_path(tables_dir, "issue_catalog"),
            daily_path, critical_path)
    issues.run_log_issue_job(*args)
    issues.run_log_issue_job(*args, days=BACKFILL_DAYS)
    return issues.read_daily_dataset(spark, daily_path)


LATE_DAY = _dt.date(2024, 4, 10)
NEW_FROM = _dt.date(2024, 6, 28)


def log_issue_daily_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log job over two deliveries: most of the log, then its last days together
    with a day that arrived late; returns the daily dataset."""
    base = fresh_path(spark, "log-deliveries")
    logs, catalog = _logs(spark, tables_dir), _catalog(spark, tables_dir)
    second = F.coalesce((utc_day("dt") == F.lit(LATE_DAY)) | (utc_day("dt") >= F.lit(NEW_FROM)),
                        F.lit(False))
    for delivery, lines in enumerate([logs.where(~second), logs.where(second)]):
        daily = run_log_delivery(spark, lines, catalog, f"{base}/state", f"{base}/daily",
                                 f"{base}/critical", delivery)
    return daily


# -- delay refunds -------------------------------------------------------------


def _trip_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_trip_feeds(spark, table_path(tables_dir, "trip_feeds"))


def _ticket_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_ticket_feeds(spark, table_path(tables_dir, "ticket_feeds"))


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.trip_records(_trip_docs(spark, tables_dir))


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.ticket_records(_ticket_docs(spark, tables_dir))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.priced_pairs(_trips(spark, tables_dir), _tickets(spark, tables_dir))


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips(spark, tables_dir)


def ticket_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tickets(spark, tables_dir)


def trip_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.trip_delays(_trips(spark, tables_dir))


def ticket_trip_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.ticket_trip_matches(_trips(spark, tables_dir), _tickets(spark, tables_dir))


def ticket_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.ticket_refunds(_trips(spark, tables_dir), _tickets(spark, tables_dir))


def passenger_refund_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.passenger_refund_report(_pairs(spark, tables_dir))


def station_weekday_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.station_weekday_metrics(_pairs(spark, tables_dir))


def station_weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.station_weekday_report(station_weekday_metrics(spark, tables_dir))


def station_weekday_report_discovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.station_weekday_report(station_weekday_metrics(spark, tables_dir), days=None)


def station_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.station_punctuality(feeds.trip_calls(_trip_docs(spark, tables_dir)).distinct())


def unmatched_ticket_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refunds.unmatched_ticket_audit(
        feeds.trip_calls(_trip_docs(spark, tables_dir)), _tickets(spark, tables_dir))


def refund_by_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = refunds.distinct_calls(_trips(spark, tables_dir))
    pairs = refunds.priced_pairs(trips, _tickets(spark, tables_dir), trip_columns=["train_no"])
    return refunds.refund_by_train(pairs)


def overlapping_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.overlapping_journeys(refunds.priced_pairs(
        _trips(spark, tables_dir), _tickets(spark, tables_dir), trip_columns=["sked_arr_time"]))


def delay_quantiles_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a sketch per station and day, then answers all ranges from what is stored."""
    stored = fresh_path(spark, "station-delays")
    calls = feeds.trip_calls(_trip_docs(spark, tables_dir))
    trends.daily_delay_sketches(calls).write.parquet(stored)
    return trends.delays_in_range(spark.read.parquet(stored))


def station_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_spellings(
        feeds.trip_calls(_trip_docs(spark, tables_dir)), _tickets(spark, tables_dir))


def station_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.station_importance(ticket_trip_matches(spark, tables_dir))


def recovered_refund_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds of tickets with a misspelt station, written into a fresh folder and read back."""
    base = fresh_path(spark, "recovered-refunds")
    return stations.run_recovered_refund_job(
        _trips(spark, tables_dir), _tickets(spark, tables_dir), f"{base}/recovered", f"{base}/open")


def feed_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds taken into a fresh folder; returns what became of them, day by day."""
    folder = fresh_path(spark, "intake")
    intake.take_in(_trip_docs(spark, tables_dir), "trips", folder, delivery=0)
    intake.take_in(_ticket_docs(spark, tables_dir), "tickets", folder, delivery=0)
    return intake.intake_report(spark, folder)


REPORT_RANGE = (_dt.date(2024, 4, 1), _dt.date(2024, 4, 14))


def refund_report_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger report over the documents of two weeks alone."""
    trip_docs = feeds.documents_between(_trip_docs(spark, tables_dir), *REPORT_RANGE)
    ticket_docs = feeds.documents_between(_ticket_docs(spark, tables_dir), *REPORT_RANGE)
    return refunds.passenger_refund_report(refunds.priced_pairs(
        feeds.trip_records(trip_docs), feeds.ticket_records(ticket_docs), *REPORT_RANGE))


def refund_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refund job for March to July 2024 into fresh report folders."""
    base = fresh_path(spark, "refund-job")
    return refunds.run_refund_report_job(
        spark, table_path(tables_dir, "trip_feeds"), table_path(tables_dir, "ticket_feeds"),
        f"{base}/reimbursement_report", f"{base}/week_agg_report")


REPORT_RENAMES = {"user_id": "passenger_id", "trip_id": "trip_ref", "price": "ticket_price",
                  "reimbursement_for_delay_total": "refund_total", "class": "ticket_class"}


def report_column_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rename_columns(passenger_refund_report(spark, tables_dir), REPORT_RENAMES)


# -- ticket and trip helpers ---------------------------------------------------


def passenger_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.passenger_difference(_tickets(spark, tables_dir))


def passenger_symmetric_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.passenger_symmetric_difference(_tickets(spark, tables_dir))


def ticket_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.ticket_price_quantiles(_tickets(spark, tables_dir))


def ticket_price_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.ticket_price_quantiles_exact(_tickets(spark, tables_dir))


def ticket_price_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.ticket_price_buckets(_tickets(spark, tables_dir))


def top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.top_stations(_tickets(spark, tables_dir))


def lump_rare_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.lump_rare_stations(_tickets(spark, tables_dir))


def service_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.service_day_spine(feeds.service_dates(_trip_docs(spark, tables_dir)))


def priced_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.priced_tickets(_tickets(spark, tables_dir))


def class_revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.class_revenue_pivot(_tickets(spark, tables_dir))


def name_space_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets.name_space_fill(_tickets(spark, tables_dir))


# -- refund model --------------------------------------------------------------


def passenger_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.passenger_index(passenger_refund_report(spark, tables_dir))


def trip_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.trip_index(passenger_refund_report(spark, tables_dir))


def refund_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.refund_features(passenger_refund_report(spark, tables_dir))


def refund_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = model.fit_refund_model(passenger_refund_report(spark, tables_dir))
    return model.coefficients(spark, fitted.model)


def refund_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.refund_predictions(passenger_refund_report(spark, tables_dir))


def refund_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.refund_model_metrics(passenger_refund_report(spark, tables_dir))


def refund_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.refund_model_holdout(passenger_refund_report(spark, tables_dir))


def refund_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refund job, then the model fitted on the passenger report read back."""
    base = fresh_path(spark, "refund-model")
    passenger_out = f"{base}/reimbursement_report"
    refunds.run_refund_report_job(
        spark, table_path(tables_dir, "trip_feeds"), table_path(tables_dir, "ticket_feeds"),
        passenger_out, f"{base}/week_agg_report")
    return model.refund_model_summary(spark, refunds.read_passenger_report(spark, passenger_out))
