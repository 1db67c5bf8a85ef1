import datetime as dt

import pytest

from railpulse import queries
from railpulse.plans import issues
from railpulse.sources.readers import date_range_predicates, scan_parquet
from railpulse.session import table_path

LAZY_QUERIES = [
    "log_ingest", "distinct_log_rows", "issue_matches", "first_issue_times",
    "issue_bucket_numbers", "throttled_issue_events", "daily_issue_counts", "daily_top_issues",
    "persistent_issue_streaks", "persistent_issues", "trip_records", "ticket_records",
    "trip_delays", "ticket_trip_matches", "ticket_refunds", "passenger_refund_report",
    "station_weekday_metrics", "station_weekday_report", "refund_report_range",
    "report_column_rename", "passenger_difference", "passenger_symmetric_difference",
    "ticket_price_quantiles", "ticket_price_buckets", "top_stations", "lump_rare_stations",
    "service_day_spine", "priced_tickets", "class_revenue_pivot", "name_space_fill",
    "passenger_index", "trip_index", "refund_features", "ticket_price_quantiles_exact",
    "issue_accounts_daily", "station_punctuality", "refund_by_train",
    "account_incidents", "unknown_issue_patterns", "unmatched_ticket_audit",
]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, small_tables, capsys, name):
    plan = plan_of(getattr(queries, name)(spark, small_tables), capsys)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, small_tables, capsys):
    plan = plan_of(queries.top_stations(spark, small_tables), capsys)
    assert "ReadSchema: struct<users:array<struct<station:string>>>" in plan
    plan = plan_of(queries.first_issue_times(spark, small_tables), capsys)
    assert "ReadSchema: struct<issue_name:string>" in plan


def test_issue_chain_broadcasts_only_the_catalog_and_never_gathers(spark, small_tables, capsys):
    plan = plan_of(queries.daily_issue_counts(spark, small_tables), capsys)
    assert "BroadcastNestedLoopJoin" in plan and "Contains" in plan
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_station_metrics_need_no_expand(spark, small_tables, capsys):
    plan = plan_of(queries.station_weekday_metrics(spark, small_tables), capsys)
    assert "Expand" not in plan
    assert "SinglePartition" not in plan


def test_refund_pairs_join_on_all_three_keys(spark, small_tables, capsys):
    plan = plan_of(queries.ticket_trip_matches(spark, small_tables), capsys)
    assert "station" in plan and "sked_dep_time" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_date_range_predicates_cover_every_row_once(spark, small_tables):
    keys = scan_parquet(spark, table_path(small_tables, "key_registry"))
    total = keys.count()
    for parts in (1, 3, 7, 400):
        preds = date_range_predicates("ecription_date", dt.date(2024, 3, 1), dt.date(2024, 6, 30),
                                      parts)
        pieces = [keys.where(p) for p in preds]
        union = pieces[0]
        for piece in pieces[1:]:
            union = union.unionAll(piece)
        assert union.count() == total
        assert union.distinct().count() == keys.distinct().count()


def test_service_days_need_no_trip_calls(spark, small_tables, capsys):
    plan = plan_of(queries.service_day_spine(spark, small_tables), capsys)
    assert "Generate explode(trips" not in plan and "REPARTITION" not in plan


def test_matched_instants_shuffle_no_text(spark, small_tables, capsys):
    logs = queries.log_ingest(spark, small_tables)
    catalog = scan_parquet(spark, table_path(small_tables, "issue_catalog"))
    plan = plan_of(issues.matched_instants(logs, catalog), capsys)
    shuffled = plan.split(") Exchange\n")[-1].split("\n")[0]
    assert "user_id" in shuffled and "logs" not in shuffled
