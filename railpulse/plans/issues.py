"""Known issues in application logs.

The chain: match each log line against the issue catalog, count how often
the issue's full signature appears, throttle every account to one match per
issue and five-minute interval (intervals anchored at the account's first
hit of the issue), total the kept counts per issue and UTC day, rank the
issues of each day and find the issues that stay in the daily top three for
five days running.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.time import utc_day
from railpulse.operators.events import (
    anchored_buckets,
    day_streaks,
    group_min,
    keep_first_per_bucket,
    match_issues,
    match_keywords,
    top_ranks,
)
from railpulse.operators.sizing import require_small
from railpulse.session import work_root
from railpulse.sources.logs import logs_on_days, read_catalog, read_logs
from railpulse.sources.readers import scan_parquet
from railpulse.sources.sinks import overwrite_partitions, write_parquet

ACCOUNT_ISSUE = ["user_id", "issue_name"]
THROTTLE_SECONDS = 300
TOP_K = 3
MIN_STREAK_DAYS = 5
# Bound on the numbers broadcast to find log lines of tied times.
TIE_SLOTS = 1 << 18
DAILY_SCHEMA = "issue_name string, sum bigint, dt_trunc date"
CRITICAL_SCHEMA = "issue_name string"


def issue_matches(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct log row and catalog issue named in it.

    Exact repeats count once.  Only matched rows are deduplicated, so the
    unmatched bulk of the log is never shuffled.
    """
    return match_issues(logs, catalog).dropDuplicates(["user_id", "logs", "dt", "issue_name"])


def first_issue_times(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Earliest time each account hit each issue, over the whole input."""
    matched = match_issues(logs, catalog).where(F.col("user_id").isNotNull())
    return group_min(matched, ACCOUNT_ISSUE, "dt", "min_dt")


def issue_bucket_numbers(logs: DataFrame, catalog: DataFrame, seconds: int = THROTTLE_SECONDS) -> DataFrame:
    """Each match numbered by its interval since the account's first hit of the issue."""
    matched = issue_matches(logs, catalog)
    return anchored_buckets(matched, ACCOUNT_ISSUE, "dt", seconds).select(
        "user_id", "issue_name", "logs", "dt", "num_occurrence", "group_no")


def throttled_issue_events(logs: DataFrame, catalog: DataFrame, seconds: int = THROTTLE_SECONDS) -> DataFrame:
    """At most one match per account, issue and interval: the earliest, then the
    smallest message text.

    Exact repeats fall into the same interval with the same time and text, so
    the input needs no separate deduplication.
    """
    matched = match_issues(logs, catalog)
    bucketed = anchored_buckets(matched, ACCOUNT_ISSUE, "dt", seconds, "_bucket")
    kept = keep_first_per_bucket(bucketed, ACCOUNT_ISSUE, "_bucket", ["dt", "logs"],
                                 ["num_occurrence"])
    return kept.select("user_id", "issue_name", "logs", "dt", "num_occurrence")


def matched_instants(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per account, issue and time, without text: the lowest and highest
    signature count (``low``, ``high``) among the messages of that time."""
    return (match_issues(logs, catalog).where(F.col("user_id").isNotNull())
            .groupBy(*ACCOUNT_ISSUE, "dt")
            .agg(F.min("num_occurrence").alias("low"), F.max("num_occurrence").alias("high")))


def throttled_instants(logs: DataFrame, catalog: DataFrame,
                       seconds: int = THROTTLE_SECONDS) -> DataFrame:
    """The kept match of every account, issue and interval, as ``matched_instants`` rows.

    The log is matched once.  Its narrow result is checkpointed, since both the
    anchors and the intervals read it, so no message text is shuffled.
    """
    work_root(logs.sparkSession)
    instants = matched_instants(logs, catalog).checkpoint(eager=True)
    bucketed = anchored_buckets(instants, ACCOUNT_ISSUE, "dt", seconds, "_bucket")
    return keep_first_per_bucket(bucketed, ACCOUNT_ISSUE, "_bucket", ["dt"], ["low", "high"])


def lines_of_ties(kept: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``lines`` that may belong to kept instants whose messages differ in their counts.

    They are picked by a hash of account and time, sent to every task as at most
    ``TIE_SLOTS`` numbers, so that the text of all other lines stays where it is.
    """
    def slot() -> Column:
        return F.pmod(F.xxhash64("user_id", "dt"), F.lit(TIE_SLOTS)).alias("_slot")

    slots = kept.where(F.col("low") < F.col("high")).select(slot()).distinct()
    return (lines.where(F.col("user_id").isNotNull()).withColumn("_slot", slot())
            .join(F.broadcast(slots), "_slot", "left_semi"))


def collapse_matches(matches: DataFrame) -> DataFrame:
    """One row per account, issue and instant: the smallest message text.

    Rows of one instant share an interval, and the kept match of an interval
    is the earliest instant's smallest text, so no other row can ever be kept.
    """
    best = F.min(F.struct("logs", "num_occurrence")).alias("_best")
    return (matches.where(F.col("user_id").isNotNull())
            .groupBy(*ACCOUNT_ISSUE, "dt").agg(best)
            .select(*ACCOUNT_ISSUE, "dt", "_best.logs", "_best.num_occurrence"))


def count_instants(kept: DataFrame, smallest: DataFrame) -> DataFrame:
    """Adds ``num_occurrence`` to kept instants: their one count, or where ``low`` and
    ``high`` differ that of the instant's row in ``smallest``."""
    tied = kept.where(F.col("low") < F.col("high")).select(
        *[F.col(c).alias(f"_{c}") for c in (*ACCOUNT_ISSUE, "dt")])
    same_instant = ((F.col("user_id") == F.col("_user_id"))
                    & (F.col("issue_name") == F.col("_issue_name"))
                    & F.col("dt").eqNullSafe(F.col("_dt")))
    settled = smallest.join(tied, same_instant, "left_semi")
    clear = kept.where(F.col("low").eqNullSafe(F.col("high")))
    return (clear.withColumn("num_occurrence", F.col("low")).unionByName(settled, allowMissingColumns=True)
            .select(*ACCOUNT_ISSUE, "dt", "num_occurrence"))


def settle_ties(kept: DataFrame, logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``num_occurrence`` to kept instants: that of the instant's smallest text.

    Text matters only where messages of one time differ in their counts, so only
    log lines of such accounts and times are matched again and shuffled with their text.
    """
    return count_instants(kept, collapse_matches(match_issues(lines_of_ties(kept, logs), catalog)))


def daily_counts_of(kept: DataFrame) -> DataFrame:
    """Total ``num_occurrence`` of kept matches per issue and UTC day (null day included)."""
    return (kept.groupBy("issue_name", utc_day("dt").alias("dt_trunc"))
            .agg(F.sum("num_occurrence").cast("bigint").alias("sum")))


def daily_issue_counts(logs: DataFrame, catalog: DataFrame, seconds: int = THROTTLE_SECONDS) -> DataFrame:
    """``(issue_name, dt_trunc, sum)``: daily signature counts after throttling."""
    kept = throttled_instants(logs, catalog, seconds).checkpoint(eager=True)
    return daily_counts_of(settle_ties(kept, logs, catalog))


def issue_accounts_daily(kept: DataFrame) -> DataFrame:
    """Accounts affected and kept matches per issue and UTC day, from throttled matches."""
    return kept.groupBy("issue_name", utc_day("dt").alias("dt_trunc")).agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count(F.lit(1)).alias("kept_matches"))


def account_incidents(logs: DataFrame, catalog: DataFrame,
                      quiet_seconds: int = THROTTLE_SECONDS) -> DataFrame:
    """Each account's issue lines joined into incidents parted by quiet time.

    An incident ends when the account's next line naming any known issue comes
    ``quiet_seconds`` or more later.  Lines count once however many issues they
    name and however often they were delivered; lines without an account or a
    time are left out.

    Lines are first gathered in fixed cells of ``quiet_seconds``: two lines of a
    cell are always closer than that.  So an account has one row per cell when
    its cells are put in order, not one per line, however busy it is.  Texts are
    told apart by digest, which keeps messages out of the shuffles.
    """
    hits = (match_keywords(logs.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull()),
                           "logs", catalog, "issue_name")
            .select("user_id", "dt", "issue_name", F.unhex(F.sha2("logs", 256)).alias("_text"),
                    F.floor(F.unix_seconds("dt") / F.lit(quiet_seconds)).alias("_cell")))
    cells = hits.groupBy("user_id", "_cell").agg(
        F.min("dt").alias("_from"), F.max("dt").alias("_to"),
        F.count_distinct("dt", "_text").alias("_lines"),
        F.collect_set("issue_name").alias("_issues"))
    in_order = Window.partitionBy("user_id").orderBy("_cell")
    gap = F.unix_seconds("_from") - F.unix_seconds(F.lag("_to").over(in_order))
    starts = F.when(gap < quiet_seconds, 0).otherwise(1)
    return (cells.withColumn("_starts", starts)
            .withColumn("_incident", F.sum("_starts").over(in_order))
            .groupBy("user_id", "_incident")
            .agg(F.min("_from").alias("start_dt"), F.max("_to").alias("end_dt"),
                 F.sum("_lines").alias("lines"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("_issues")))).alias("issues"))
            .drop("_incident"))


def unknown_issue_patterns(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Patterns of the log lines that name no known issue, to find what the catalog lacks.

    A pattern is the message's first line with every run of digits written as
    ``#``.  Per pattern: its distinct log lines, the accounts they concern and
    their earliest and latest times.  Figures are taken per pattern and account
    first, so that a pattern with a large share of all lines is spread.
    """
    known = catalog.where(F.length("issue_name") > 0).select("issue_name")
    require_small(known)
    unknown = logs.where(F.length("logs") > 0).join(
        F.broadcast(known), F.col("logs").contains(F.col("issue_name")), "left_anti")
    first_line = F.substring_index("logs", "\n", 1)
    lines = unknown.select(
        F.regexp_replace(first_line, "[0-9]+", "#").alias("pattern"), "user_id", "dt",
        F.struct("dt", F.unhex(F.sha2("logs", 256)).alias("text")).alias("_line"))
    per_account = lines.groupBy("pattern", "user_id").agg(
        F.count_distinct("_line").alias("_lines"), F.min("dt").alias("_first"),
        F.max("dt").alias("_last"))
    return per_account.groupBy("pattern").agg(
        F.sum("_lines").alias("lines"), F.count("user_id").alias("accounts"),
        F.min("_first").alias("first_dt"), F.max("_last").alias("last_dt"))


def daily_top_issues(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    """Issues in the top ``k`` distinct daily sums of their day, ties included."""
    return top_ranks(daily.select("issue_name", "dt_trunc", "sum"), ["dt_trunc"], "sum", k)


def persistent_issue_streaks(daily: DataFrame, k: int = TOP_K,
                             min_days: int = MIN_STREAK_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days in the daily top ``k``."""
    top = daily_top_issues(daily, k).where(F.col("dt_trunc").isNotNull())
    return day_streaks(top, ["issue_name"], "dt_trunc", min_days).select(
        "issue_name", "start_day", "end_day", "days")


def persistent_issues(daily: DataFrame, k: int = TOP_K,
                      min_days: int = MIN_STREAK_DAYS) -> DataFrame:
    """One row per qualifying run, carrying only the issue name."""
    return persistent_issue_streaks(daily, k, min_days).select("issue_name")


# -- the log job ---------------------------------------------------------------


def read_daily_dataset(spark: SparkSession, daily_path: str) -> DataFrame:
    """The whole daily dataset, with ``dt_trunc`` recovered from folder names.

    Rows without an issue name only mark a day that was rewritten empty.
    """
    return (scan_parquet(spark, daily_path, DAILY_SCHEMA)
            .where(F.col("issue_name").isNotNull()).select("issue_name", "dt_trunc", "sum"))


def run_log_issue_job(spark: SparkSession, logs_path: str, catalog_path: str,
                      daily_path: str, critical_path: str,
                      days: tuple[_dt.date, _dt.date] | None = None,
                      logs_format: str = "parquet") -> DataFrame:
    """The log job: daily counts by day, then persistent issues.

    Daily counts replace only the days this run produces, so earlier days stay
    and a re-run replaces instead of adding.  The whole daily dataset is read
    back and the critical issues computed from it replace the earlier output.
    With ``days``, only log rows on those UTC days are processed (a backfill).
    ``logs_format`` is ``parquet`` or ``csv``.  Returns the critical issues as
    written.
    """
    logs = read_logs(spark, logs_path, logs_format)
    if days is not None:
        logs = logs_on_days(logs, days[0], days[1])
    daily = daily_issue_counts(logs, read_catalog(spark, catalog_path))
    overwrite_partitions(daily, daily_path, "dt_trunc")
    critical = persistent_issues(read_daily_dataset(spark, daily_path))
    write_parquet(critical, critical_path)
    return scan_parquet(spark, critical_path, CRITICAL_SCHEMA)


# -- DuckDB statements of the same results, used as test oracles ---------------

ISSUE_MATCHES_SQL = """
WITH logs AS (
  SELECT DISTINCT user_id, logs,
         CAST(TRY_CAST(dt AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS dt
  FROM app_logs
)
SELECT l.user_id, l.logs, l.dt, c.issue_name,
       CAST((length(l.logs) - length(replace(l.logs, c.issue_affiliate, '')))
            // length(c.issue_affiliate) AS INTEGER) AS num_occurrence
FROM logs l JOIN issue_catalog c ON contains(l.logs, c.issue_name)
"""

THROTTLED_ISSUE_EVENTS_SQL = """
WITH m AS (
  SELECT * FROM (""" + ISSUE_MATCHES_SQL + """) WHERE user_id IS NOT NULL
), t0 AS (
  SELECT user_id, issue_name, min(dt) AS t0 FROM m GROUP BY ALL
), b AS (
  SELECT m.*, CAST(floor((floor(epoch(m.dt)) - floor(epoch(t0.t0))) / 300) AS INTEGER) AS bucket
  FROM m JOIN t0 USING (user_id, issue_name)
)
SELECT user_id, issue_name, logs, dt, num_occurrence FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, issue_name, bucket
                               ORDER BY dt NULLS FIRST, logs) AS rn FROM b)
WHERE rn = 1
"""

DAILY_ISSUE_COUNTS_SQL = """
SELECT issue_name, CAST(timezone('UTC', dt) AS DATE) AS dt_trunc,
       CAST(sum(num_occurrence) AS BIGINT) AS sum
FROM (""" + THROTTLED_ISSUE_EVENTS_SQL + """) GROUP BY ALL
"""

DAILY_TOP_ISSUES_SQL = """
SELECT * FROM (
  SELECT issue_name, dt_trunc, sum,
         CAST(dense_rank() OVER (PARTITION BY dt_trunc ORDER BY sum DESC) AS INTEGER) AS dr
  FROM (""" + DAILY_ISSUE_COUNTS_SQL + """)) WHERE dr <= 3
"""

PERSISTENT_ISSUE_STREAKS_SQL = """
WITH top AS (
  SELECT issue_name, dt_trunc FROM (""" + DAILY_TOP_ISSUES_SQL + """) WHERE dt_trunc IS NOT NULL
), g AS (
  SELECT issue_name, dt_trunc,
         dt_trunc - CAST(row_number() OVER (PARTITION BY issue_name ORDER BY dt_trunc) AS INTEGER) AS grp
  FROM top
)
SELECT issue_name, min(dt_trunc) AS start_day, max(dt_trunc) AS end_day, count(*) AS days
FROM g GROUP BY issue_name, grp HAVING count(*) >= 5
"""

PERSISTENT_ISSUES_SQL = "SELECT issue_name FROM (" + PERSISTENT_ISSUE_STREAKS_SQL + ")"

FIRST_ISSUE_TIMES_SQL = """
SELECT user_id, issue_name, min(dt) AS min_dt
FROM (""" + ISSUE_MATCHES_SQL + """) WHERE user_id IS NOT NULL GROUP BY ALL
"""

DISTINCT_LOG_ROWS_SQL = """
SELECT DISTINCT user_id, logs, TRY_CAST(dt AS TIMESTAMPTZ) AS dt FROM app_logs
"""

LOG_INGEST_SQL = """
SELECT user_id, logs, TRY_CAST(dt AS TIMESTAMPTZ) AS dt FROM app_logs
"""

ISSUE_BUCKET_NUMBERS_SQL = """
WITH m AS (SELECT * FROM (""" + ISSUE_MATCHES_SQL + """) WHERE user_id IS NOT NULL),
t0 AS (SELECT user_id, issue_name, min(dt) AS t0 FROM m GROUP BY ALL)
SELECT m.user_id, m.issue_name, m.logs, m.dt, m.num_occurrence,
       CAST(floor((floor(epoch(m.dt)) - floor(epoch(t0.t0))) / 300) AS INTEGER) AS group_no
FROM m JOIN t0 USING (user_id, issue_name)
"""

# The backfill re-runs the job for 2024-04-01 to 2024-04-07 only: those days
# come from the subset's counts, every other day from the full run.
_BACKFILL_SUBSET = """
(SELECT * FROM app_logs
 WHERE CAST(timezone('UTC', TRY_CAST(dt AS TIMESTAMPTZ)) AS DATE)
       BETWEEN DATE '2024-04-01' AND DATE '2024-04-07')
"""

LOG_ISSUE_BACKFILL_SQL = """
WITH full_run AS (""" + DAILY_ISSUE_COUNTS_SQL + """),
sub_run AS (""" + DAILY_ISSUE_COUNTS_SQL.replace("FROM app_logs", "FROM " + _BACKFILL_SUBSET) + """)
SELECT * FROM sub_run
UNION ALL
SELECT * FROM full_run
WHERE dt_trunc IS NULL OR dt_trunc NOT IN (SELECT dt_trunc FROM sub_run WHERE dt_trunc IS NOT NULL)
"""

ISSUE_ACCOUNTS_DAILY_SQL = """
SELECT issue_name, CAST(timezone('UTC', dt) AS DATE) AS dt_trunc,
       count(DISTINCT user_id) AS accounts, count(*) AS kept_matches
FROM (""" + THROTTLED_ISSUE_EVENTS_SQL + """) GROUP BY ALL
"""

ACCOUNT_INCIDENTS_SQL = """
WITH hits AS (
  SELECT DISTINCT l.user_id, l.logs, epoch_us(TRY_CAST(l.dt AS TIMESTAMPTZ)) AS us
  FROM app_logs l WHERE l.user_id IS NOT NULL AND TRY_CAST(l.dt AS TIMESTAMPTZ) IS NOT NULL
    AND EXISTS (SELECT 1 FROM issue_catalog c WHERE contains(l.logs, c.issue_name))
), marked AS (
  SELECT *, CASE WHEN us // 1000000 - lag(us) OVER w // 1000000 < 300 THEN 0 ELSE 1 END AS starts
  FROM hits WINDOW w AS (PARTITION BY user_id ORDER BY us)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY us, logs
                              ROWS UNBOUNDED PRECEDING) AS incident
  FROM (SELECT user_id, logs, us, max(starts) OVER (PARTITION BY user_id, us) *
               CASE WHEN row_number() OVER (PARTITION BY user_id, us ORDER BY logs) = 1
                    THEN 1 ELSE 0 END AS starts FROM marked)
), named AS (
  SELECT n.user_id, n.incident, list_sort(list(DISTINCT c.issue_name)) AS issues
  FROM numbered n JOIN issue_catalog c ON contains(n.logs, c.issue_name)
  GROUP BY n.user_id, n.incident
)
SELECT user_id, make_timestamptz(min(us)) AS start_dt, make_timestamptz(max(us)) AS end_dt,
       count(*) AS lines, any_value(issues) AS issues
FROM numbered JOIN named USING (user_id, incident) GROUP BY user_id, incident
"""

UNKNOWN_ISSUE_PATTERNS_SQL = """
WITH rows AS (
  SELECT DISTINCT user_id, logs, TRY_CAST(dt AS TIMESTAMPTZ) AS dt FROM app_logs
  WHERE logs <> ''
)
SELECT regexp_replace(split_part(logs, chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS lines, count(DISTINCT user_id) AS accounts,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM rows WHERE NOT EXISTS (SELECT 1 FROM issue_catalog c WHERE contains(logs, c.issue_name))
GROUP BY 1
"""
