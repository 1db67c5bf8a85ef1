import datetime as dt

import pytest

import frames
from railpulse import queries
from railpulse.plans import refunds
from railpulse.sources.feeds import (
    TICKET_FEED_SCHEMA,
    TRIP_FEED_SCHEMA,
    ticket_records,
    trip_records,
)

LOCAL = dt.timezone(dt.timedelta(hours=3))


def trip_text(t: dt.datetime | None) -> str | None:
    return None if t is None else t.strftime("%a %b %d %H:%M:%S %Y")


def day_text(d: dt.date, weekday: str | None = None) -> str:
    text = d.strftime("%a %b %d %Y")
    return text if weekday is None else weekday + text[3:]


def trip(station, platform, train, dep, dep_delay, arr_delay, arr_before=15):
    """A call departing at local wall-clock ``dep``, delays in minutes (None = unknown)."""
    arr = dep - dt.timedelta(minutes=arr_before)
    act_dep = None if dep_delay is None else dep + dt.timedelta(minutes=dep_delay)
    act_arr = None if arr_delay is None else arr + dt.timedelta(minutes=arr_delay)
    return (station, platform, train, trip_text(dep), trip_text(arr), trip_text(act_dep),
            trip_text(act_arr))


def ticket(user, name, station, platform, dep_local, cls, price):
    utc = (dep_local.replace(tzinfo=LOCAL).astimezone(dt.timezone.utc)
           .strftime("%Y-%m-%d %H:%M:%S UTC"))
    return (user, name, station, platform, utc, cls, price)


# Made-up stations, passengers and fares: a prompt train, one an hour late, one cancelled
# ticket class, and days without records.
MON, TUE = dt.date(2024, 6, 3), dt.date(2024, 6, 4)
EARLY, NOON = dt.datetime(2024, 6, 3, 6, 5), dt.datetime(2024, 6, 4, 12, 0)
SAMPLE_TRIPS = [
    (day_text(MON, "Sun"), [trip("Elm Halt", 4, "R7", EARLY, 2, 10)]),   # wrong weekday word
    (day_text(TUE), [trip("Oak Park", 2, "R9", NOON, 60, 90)]),
    (day_text(TUE), []),
    (None, None),
]
SAMPLE_TICKETS = [
    (day_text(MON), [ticket("71", "Pia Moss", "Elm Halt", 4, EARLY, "ECONOM", 40.0),
                     ticket("72", "Max Reed", "Elm Halt", 4, EARLY, "VIP", 90.0),
                     ticket("73", "Jo Dale", "Elm Halt", 5, EARLY, "VIP", 90.0)]),   # no such platform
    (day_text(TUE), [ticket("71", "Pia Moss", "Oak Park", 2, NOON, "VIP", 50.0),
                     ticket("71", "Pia Moss", "Oak Park", 2, NOON, "VIP", 60.0),
                     ticket("74", "Lea Ford", "Oak Park", 2, NOON, "STANDART", 30.0)]),
]


def frames_of(spark, trip_docs, ticket_docs):
    trips = trip_records(spark.createDataFrame(trip_docs, TRIP_FEED_SCHEMA))
    tickets = ticket_records(spark.createDataFrame(ticket_docs, TICKET_FEED_SCHEMA))
    return trips, tickets


def test_sample_passenger_report(spark):
    trips, tickets = frames_of(spark, SAMPLE_TRIPS, SAMPLE_TICKETS)
    pairs = refunds.priced_pairs(trips, tickets)
    got = {(r.user_id, r.trip_id.split("|")[0]): (r.price, round(r.reimbursement_for_delay_total, 6))
           for r in refunds.passenger_refund_report(pairs).collect()}
    # A tenth of the fare for ten minutes; from an hour on the whole fare, and 100 more for VIP.
    assert got == {("71", "R7"): (40.0, 4.0), ("72", "R7"): (90.0, 9.0),
                   ("71", "R9"): (50.0, 310.0), ("74", "R9"): (30.0, 30.0)}


def test_sample_station_report(spark):
    trips, tickets = frames_of(spark, SAMPLE_TRIPS, SAMPLE_TICKETS)
    metrics = refunds.station_weekday_metrics(refunds.priced_pairs(trips, tickets))
    got = {(r.station, r.dayweek_name): (r.trips_cnt, r.user_cnt, r.vip_cnt, r.standart_cnt,
                                         r.econom_cnt, round(r.total_price, 6),
                                         round(r.total_income, 6)) for r in metrics.collect()}
    assert got == {("Elm Halt", "Monday"): (2, 2, 1, 0, 1, 130.0, 117.0),
                   ("Oak Park", "Tuesday"): (3, 2, 1, 1, 0, 140.0, -200.0)}
    report = refunds.station_weekday_report(metrics)
    assert report.columns == ["station", *refunds.WEEKDAYS]
    elm = report.where("station = 'Elm Halt'").first()
    assert elm.Sunday.asDict() == {"trips_cnt": 0, "user_cnt": 0, "vip_cnt": 0, "standart_cnt": 0,
                                   "econom_cnt": 0, "total_price": None, "total_income": None}
    assert elm.Monday.trips_cnt == 2
    discovered = refunds.station_weekday_report(metrics, days=None)
    assert discovered.columns == ["station", "Monday", "Tuesday"]


def test_a_call_sent_again_counts_once_in_train_and_punctuality_reports(spark):
    results = []
    for docs in (SAMPLE_TRIPS, SAMPLE_TRIPS + SAMPLE_TRIPS[:2]):
        trips, tickets = frames_of(spark, docs, SAMPLE_TICKETS)
        calls = refunds.distinct_calls(trips)
        pairs = refunds.priced_pairs(calls, tickets, trip_columns=["train_no"])
        results.append((sorted(map(tuple, refunds.refund_by_train(pairs).collect())),
                        sorted(map(tuple, refunds.station_punctuality(calls).collect()))))
    assert results[0] == results[1]


def test_refund_edge_cases(spark):
    dep = dt.datetime(2024, 5, 5, 12, 0, 0)
    trips = [(day_text(dep.date()), [
        trip("A", 1, "1", dep, 75, -5),             # early arrival: negative refund
        trip("A", 2, "2", dep, 59, 60),             # exactly 60 late: full price
        trip("A", 3, "3", dep, None, None),         # unknown delays
        trip("A", 4, "4", dep, 120, 30),
    ])]
    tickets = [(day_text(dep.date()), [
        ticket("1", "x", "A", 1, dep, "VIP", 100.0),
        ticket("2", "x", "A", 2, dep, "VIP", 80.0),
        ticket("3", "x", "A", 3, dep, "VIP", 50.0),
        ticket("4", "x", "A", 4, dep, "vip", 10.0),       # not exactly VIP: no bonus
        ticket("5", "x", "A", 4, dep, "ECONOM", None),     # unknown price
        ticket("6", "x", "A ", 4, dep, "VIP", 10.0),       # trailing space: no match
        ticket("7", "x", "A", 4, dep, "VIP", 20.0),
        ticket("7", "x", "A", 4, dep, "VIP", 18.0),        # repeat at another price
    ])]
    t, u = frames_of(spark, trips, tickets)
    rows = {(r.user_id, r.price): r for r in refunds.ticket_refunds(t, u).collect()}
    assert (rows[("1", 100.0)].reimbursement_dep_delay, rows[("1", 100.0)].reimbursement_for_delay) == (100, 95.0)
    assert rows[("2", 80.0)].reimbursement_dep_delay == 0
    assert rows[("2", 80.0)].reimbursement_arr_delay == 80.0
    assert (rows[("3", 50.0)].reimbursement_dep_delay, rows[("3", 50.0)].reimbursement_arr_delay) == (0, 50.0)
    assert rows[("4", 10.0)].reimbursement_for_delay == 3.0
    assert rows[("5", None)].reimbursement_for_delay is None
    assert "6" not in {k[0] for k in rows}
    report = {r.user_id: r for r in refunds.passenger_refund_report(
        refunds.priced_pairs(t, u)).collect()}
    assert (report["7"].price, report["7"].reimbursement_for_delay_total) == (18.0, 100 + 6.0 + 100 + 5.4)
    assert report["5"].price is None and report["5"].reimbursement_for_delay_total is None


def test_identical_calls_get_distinct_stable_ids_and_both_pair(spark):
    dep = dt.datetime(2024, 6, 1, 8, 0, 0)
    call = trip("B", 1, "77", dep, 0, 0)
    trips = [(day_text(dep.date()), [call, call]), (day_text(dep.date()), [call])]
    tickets = [(day_text(dep.date()), [ticket("9", "x", "B", 1, dep, "ECONOM", 5.0)])]
    t, u = frames_of(spark, trips, tickets)
    ids = sorted(r.trip_id for r in t.collect())
    assert ids == ["77|B|1|2024-06-01 05:00:00|1", "77|B|1|2024-06-01 05:00:00|2",
                   "77|B|1|2024-06-01 05:00:00|3"]
    assert refunds.ticket_refunds(t, u).count() == 3


def test_unmatched_tickets_name_their_reason_and_nearest_call(spark):
    dep = dt.datetime(2024, 5, 6, 7, 0)
    later = dep + dt.timedelta(days=3, minutes=30)
    trips = [(day_text(dep.date()), [trip("Quay", 1, "9", dep, 0, 3), trip("Quay", 1, "9", later, 0, 3)])] * 2
    cases = [("1", "Quay", 1, dep), ("2", " qUAY", 1, dep), ("3", "Quay", 2, dep), ("4", None, 1, dep),
             ("5", "Quay", 1, dep + dt.timedelta(days=2)), ("6", "Quay", 1, dep + dt.timedelta(minutes=4))]
    tickets = [(day_text(dep.date()), [ticket(u, "x", s, p, t, "ECONOM", 1.0) for u, s, p, t in cases]),
               (day_text(dt.date(2023, 5, 6)), [ticket("7", "x", "Quay", 1, dep, "ECONOM", 1.0)])]
    got = refunds.unmatched_ticket_audit(*frames_of(spark, trips, tickets)).collect()
    assert sorted((r.user_id, r.reason, r.gap_min) for r in got) == [
        ("2", "station text", None), ("3", "platform", None), ("4", "incomplete", None),
        ("5", "no call", 24 * 60 + 30.0), ("6", "no call", 4.0), ("7", "out of period", None)]


def test_documents_outside_the_period_are_skipped(spark):
    dep = dt.datetime(2024, 8, 2, 8, 0, 0)
    trips = [(day_text(dep.date()), [trip("C", 1, "5", dep, 0, 0)])]
    tickets = [(day_text(dep.date()), [ticket("1", "x", "C", 1, dep, "VIP", 5.0)])]
    t, u = frames_of(spark, trips, tickets)
    assert refunds.ticket_refunds(t, u).count() == 0
    assert refunds.ticket_refunds(t, u, dt.date(2024, 8, 1), dt.date(2024, 8, 31)).count() == 1


ORACLES = {
    "trip_records": refunds.TRIP_RECORDS_SQL,
    "ticket_records": refunds.TICKET_RECORDS_SQL,
    "trip_delays": refunds.TRIP_DELAYS_SQL,
    "ticket_trip_matches": refunds.TICKET_TRIP_MATCHES_SQL,
    "ticket_refunds": refunds.TICKET_REFUNDS_SQL,
    "passenger_refund_report": refunds.PASSENGER_REFUND_REPORT_SQL,
    "station_weekday_metrics": refunds.STATION_WEEKDAY_METRICS_SQL,
    "refund_report_range": refunds.REFUND_REPORT_RANGE_SQL,
    "station_weekday_report": refunds.STATION_WEEKDAY_REPORT_SQL,
    "station_punctuality": refunds.STATION_PUNCTUALITY_SQL,
    "unmatched_ticket_audit": refunds.UNMATCHED_TICKET_AUDIT_SQL,
    "refund_by_train": refunds.REFUND_BY_TRAIN_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = frames.spark_rows(getattr(queries, name)(spark, tables))
    expected = frames.duck_rows(frames.duck(tables), ORACLES[name])
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_report_cells_equal_the_metrics(spark, small_tables):
    metrics = {(r.station, r.dayweek_name): tuple(r)[2:]
               for r in queries.station_weekday_metrics(spark, small_tables).collect()}
    for row in queries.station_weekday_report(spark, small_tables).collect():
        for day in refunds.WEEKDAYS:
            cell = tuple(row[day])
            assert cell == metrics.get((row.station, day), (0, 0, 0, 0, 0, None, None))


def test_punctuality_shares_and_train_refunds(spark):
    dep = dt.datetime(2024, 5, 6, 7, 0, 0)   # a Monday
    trips = [(day_text(dep.date()), [trip("P", 1, "9", dep, 0, 3), trip("P", 2, "9", dep, 0, 10),
                                      trip("P", 3, "9", dep, 0, 60), trip("P", 4, "9", dep, 0, None)])]
    tickets = [(day_text(dep.date()), [ticket("1", "x", "P", 1, dep, "ECONOM", 100.0),
                                        ticket("2", "x", "P", 3, dep, "ECONOM", 50.0)])]
    t, u = frames_of(spark, trips, tickets)
    row = refunds.station_punctuality(t).first()
    assert (row.calls, row.known_arrivals) == (4, 3)
    assert (row.within_5_min, row.within_15_min, row.under_60_min) == (1 / 3, 2 / 3, 2 / 3)
    train = refunds.refund_by_train(refunds.priced_pairs(t, u, trip_columns=["train_no"])).first()
    assert (train.train_no, train.month, train.tickets, train.passengers) == ("9", dt.date(2024, 5, 1), 2, 2)
    assert (train.total_price, train.total_refund) == (150.0, 53.0)


@pytest.mark.parametrize("name,sql", [("ticket_refunds", refunds.TICKET_REFUNDS_SQL),
                                      ("station_weekday_metrics", refunds.STATION_WEEKDAY_METRICS_SQL)])
def test_results_do_not_depend_on_the_session_zone(spark, small_tables, name, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = frames.spark_rows(getattr(queries, name)(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = frames.duck_rows(frames.duck(small_tables), sql)
    assert frames.same_rows(got, expected), frames.diff(got, expected)


def test_missing_and_empty_train_numbers_have_different_ids(spark):
    times = ["Fri Mar 01 10:00:00 2024"] * 4
    docs = spark.createDataFrame(
        [("Fri Mar 01 2024", [("A", 1, number, *times) for number in (None, "", None, "7")])],
        TRIP_FEED_SCHEMA)
    ids = [r.trip_id for r in trip_records(docs).collect()]
    assert len(set(ids)) == 4
