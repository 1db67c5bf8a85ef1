import datetime as dt

from pyspark.sql import functions as F

from railpulse.functions import (
    count_substring,
    fill_spaces_with_rarest,
    minutes_between,
    parse_iso_instant,
    parse_weekday_date,
    parse_weekday_time,
    parse_zoned_time,
    title_case,
    utc_day,
    utc_text,
    weekday_name,
)

UTC = dt.timezone.utc


def _epoch(spark, expr_df, col):
    return [r[0] for r in expr_df.select(F.unix_seconds(col)).collect()]


def test_iso_instants_with_offsets_and_bad_text(spark):
    # The impossible date and the 'n/a' text are made up for the test.
    df = spark.createDataFrame(
        [("2024-05-01T14:03:09+03:00",), ("2024-05-01T11:03:09Z",),
         ("2024-05-01T11:03:09.250+00:00",), ("2024-02-30T25:61:00+01:00",), ("n/a",),
         ("",), (None,)], "dt string")
    rows = df.select(F.unix_micros(parse_iso_instant("dt"))).collect()
    base = int(dt.datetime(2024, 5, 1, 11, 3, 9, tzinfo=UTC).timestamp()) * 1_000_000
    assert [r[0] for r in rows] == [base, base, base + 250_000, None, None, None, None]


def test_weekday_texts_ignore_a_wrong_weekday(spark):
    # Made-up feed texts: 'Fri' is wrong for 2024-04-16 (a Tuesday), the rest is used.
    df = spark.createDataFrame(
        [("Tue Apr 16 09:41:27 2024", "Tue Apr 16 2024"),
         ("Fri Apr 16 09:41:27 2024", "Fri Apr 16 2024"),
         ("Tue Apr 32 09:41:27 2024", "garbage"), (None, None)], "t string, d string")
    rows = df.select(F.unix_seconds(parse_weekday_time("t", "+03:00")),
                     parse_weekday_date("d")).collect()
    expected = int(dt.datetime(2024, 4, 16, 6, 41, 27, tzinfo=UTC).timestamp())
    assert [r[0] for r in rows] == [expected, expected, None, None]
    assert [r[1] for r in rows] == [dt.date(2024, 4, 16), dt.date(2024, 4, 16), None, None]


def test_parsing_does_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("Tue Apr 16 09:41:27 2024", "2024-04-16 06:41:27 UTC",
                                 "2024-04-16T23:30:00-02:00")], "a string, b string, c string")
    exprs = [F.unix_seconds(parse_weekday_time("a")), F.unix_seconds(parse_zoned_time("b")),
             utc_day(parse_iso_instant("c")), utc_text(parse_zoned_time("b"))]
    before = df.select(*exprs).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(*exprs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before[0] == before[1]
    assert before[2] == dt.date(2024, 4, 17)
    assert before[3] == "2024-04-16 06:41:27"


def test_minutes_between_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 16, 10, 0, 30), dt.datetime(2024, 4, 16, 10, 0, 0)),
                                (dt.datetime(2024, 4, 16, 9, 59, 0), dt.datetime(2024, 4, 16, 10, 0, 0)),
                                (None, dt.datetime(2024, 4, 16, 10, 0, 0))], "a timestamp, s timestamp")
    assert [r[0] for r in df.select(minutes_between("a", "s")).collect()] == [0.5, -1.0, None]
    days = spark.createDataFrame([(dt.date(2024, 4, 16),), (dt.date(2024, 4, 21),)], "d date")
    assert [r[0] for r in days.select(weekday_name("d")).collect()] == ["Tuesday", "Sunday"]


def test_count_substring_is_literal_and_non_overlapping(spark):
    df = spark.createDataFrame(
        [("aaaa", "aa"), ("x.y x.y xzy", "x.y"), ("cost $5 (est.) $5", "$5"),
         ("no match", "zzz"), (None, "a"), ("abc", "")], "t string, n string")
    assert [r[0] for r in df.select(count_substring("t", "n")).collect()] == [2, 2, 2, 0, None, None]


def test_fill_spaces_with_rarest(spark):
    df = spark.createDataFrame([("noon on a moon",), ("Олена Ко",), ("   ",), ("",), (None,),
                                ("ab",), ("aab b",)], "s string")
    got = [r[0] for r in df.select(fill_spaces_with_rarest("s")).collect()]
    assert got == ["noonaonaaamoon", "ОленаОКо", "   ", "", None, "ab", "aabab"]


def test_title_case_parts_words_at_any_white_space(spark):
    df = spark.createDataFrame([("mia d'Arc",), ("UNA  von\tder\nau ",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == [
        "Mia D'arc", "Una  Von\tDer\nAu ", "", None]


def test_iso_offsets_of_hours_and_fine_fractions(spark):
    df = spark.createDataFrame([("2024-05-01T14:03:09+03",), ("2024-05-01T11:03:09.1234567Z",)],
                               "dt string")
    base = int(dt.datetime(2024, 5, 1, 11, 3, 9, tzinfo=UTC).timestamp()) * 1_000_000
    assert [r[0] for r in df.select(F.unix_micros(parse_iso_instant("dt"))).collect()] == [
        base, base + 123_456]
