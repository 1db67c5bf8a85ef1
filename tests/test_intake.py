"""Taking in feed documents, in one or several deliveries."""

import frames
from pyspark.sql import functions as F

from railpulse import queries
from railpulse.plans import intake
from railpulse.session import fresh_path
from railpulse.sources.feeds import TICKET_FEED_SCHEMA, TRIP_FEED_SCHEMA, read_ticket_feeds


def test_one_delivery_matches_duckdb(spark, small_tables):
    got = frames.spark_rows(queries.feed_intake_job(spark, small_tables))
    expected = frames.duck_rows(frames.duck(small_tables), intake.FEED_INTAKE_SQL)
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_deliveries_sent_or_run_again_store_nothing_twice(spark, small_tables):
    folder = fresh_path(spark, "test-intake")
    docs = read_ticket_feeds(spark, f"{small_tables}/ticket_feeds.parquet")
    early = F.coalesce(F.crc32(F.col("date").cast("binary")) % 3 == 0, F.lit(False))
    intake.take_in(spark.createDataFrame([], TRIP_FEED_SCHEMA), "trips", folder, 0)
    for delivery, part in [(0, docs.where(early)), (1, docs), (0, docs.where(early)), (1, docs)]:
        intake.take_in(part, "tickets", folder, delivery)
    expected = {r.date: r for r in queries.feed_intake_job(spark, small_tables).collect()
                if r.feed == "tickets"}
    again = {r.date: r for r in intake.intake_report(spark, folder).collect()}
    assert again.keys() == expected.keys()
    for day, row in again.items():
        assert (row.documents, row.stored, row.set_aside) == (
            expected[day].documents, expected[day].stored, expected[day].set_aside)
    assert sum(r.documents + r.resent for r in again.values()) == docs.count() + docs.where(early).count()


def test_reasons(spark):
    folder = fresh_path(spark, "test-intake")
    at, day = "2024-03-05 08:00:00 UTC", "Tue Mar 05 2024"

    def ticket(station="Oakham", platform=1, time=at):
        return ("u1", "A Name", station, platform, time, "VIP", 9.5)

    docs = [(day, [ticket(), ticket(), ticket(station=None), ticket(platform=None), ticket(time="soon"), None]),
            (None, [ticket()]), (None, None), (None, None), (day, [])]
    intake.take_in(spark.createDataFrame(docs, TICKET_FEED_SCHEMA), "tickets", folder, 0)
    intake.take_in(spark.createDataFrame([], TRIP_FEED_SCHEMA), "trips", folder, 0)
    aside = intake.stored_records(spark, folder, "tickets", "set_aside")
    assert sorted(r.reason for r in aside.collect()) == [
        "date", "platform", "sked_dep_time", "station", "station"]
    assert intake.stored_records(spark, folder, "tickets").count() == 2
    report = {str(r.date): tuple(r)[2:] for r in intake.intake_report(spark, folder).collect()}
    assert report == {"2024-03-05": (2, 0, 2, 4), "None": (2, 1, 0, 1)}
