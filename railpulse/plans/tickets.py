"""Ticket and trip table helpers: period differences of passengers, price
quantiles and bins, most frequent stations, a service-day series, tidy names
and a revenue pivot by class."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.text import fill_spaces_with_rarest, title_case
from railpulse.operators.ranking import exact_quantiles
from railpulse.operators.tables import (
    date_spine,
    difference,
    drop_null_rows,
    keyed_uniform,
    lump_rare_values,
    pivot_sum,
    symmetric_difference,
    top_values,
)
from railpulse.sources.feeds import filter_date_range

FIRST_PERIOD = (_dt.date(2024, 3, 1), _dt.date(2024, 4, 30))
SECOND_PERIOD = (_dt.date(2024, 5, 1), _dt.date(2024, 7, 31))
QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
CLASSES = ["VIP", "STANDART", "ECONOM"]


def _passengers(tickets: DataFrame, period: tuple[_dt.date, _dt.date]) -> DataFrame:
    return filter_date_range(tickets, "date", *period).select("user_id")


def passenger_difference(tickets: DataFrame, first=FIRST_PERIOD, second=SECOND_PERIOD) -> DataFrame:
    """One row per first-period ticket whose passenger never travels in the second."""
    return difference(_passengers(tickets, first), _passengers(tickets, second))


def passenger_symmetric_difference(tickets: DataFrame, first=FIRST_PERIOD,
                                   second=SECOND_PERIOD) -> DataFrame:
    """Ticket rows of passengers found in exactly one of the two periods."""
    return symmetric_difference(_passengers(tickets, first), _passengers(tickets, second))


def quantile_summary(df: DataFrame, col: str, probs: Sequence[float] = QUARTILES,
                     error: float = 0.01) -> DataFrame:
    """Approximate quantiles within ``error`` rank error: ``(probability, col)`` rows.

    Spark's summary sketch is merged across tasks, so no value is sorted
    globally; probabilities 0 and 1 give the exact minimum and maximum.
    With ``error=0`` the exact quantiles are computed instead.
    """
    if error == 0:
        return exact_quantiles(df, col, probs)
    # The sketch's own error can exceed 1 / accuracy on few values, so it gets a hundredth.
    accuracy = int(round(100 / error))
    values = F.percentile_approx(F.col(col), F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return (df.where(F.col(col).isNotNull())
            .agg(values.alias("_v"))
            .where(F.col("_v").isNotNull())
            .select(F.explode(F.arrays_zip(probs_col.alias("probability"), F.col("_v").alias(col)))
                    .alias("_z"))
            .select(F.col("_z.probability").alias("probability"),
                    F.col(f"_z.{col}").cast("double").alias(col)))


def ticket_price_quantiles(tickets: DataFrame, error: float = 0.01) -> DataFrame:
    return quantile_summary(tickets, "price", QUARTILES, error)


def ticket_price_quantiles_exact(tickets: DataFrame) -> DataFrame:
    return exact_quantiles(tickets, "price", QUARTILES)


def quantile_buckets(df: DataFrame, col: str, n: int = 10, error: float = 0.01,
                     out: str = "bucket") -> DataFrame:
    """Equal-frequency bin number ``0.0 .. n-1`` from approximate quantile splits.

    Bins are ``[s_i, s_(i+1))`` with the last one closed; repeated splits are
    merged.  Only the ``n + 1`` split values reach the driver; the binning is a
    built-in expression over every row.
    """
    probs = [i / n for i in range(n + 1)]
    found = quantile_summary(df, col, probs, error).orderBy("probability").collect()
    splits = sorted(set(r[col] for r in found))
    inner = splits[1:-1]
    bucket = F.lit(0.0)
    for s in inner:
        bucket = bucket + F.when(F.col(col) >= F.lit(s), F.lit(1.0)).otherwise(F.lit(0.0))
    return df.withColumn(out, F.when(F.col(col).isNotNull(), bucket).cast("double"))


def ticket_price_buckets(tickets: DataFrame, n: int = 10) -> DataFrame:
    return quantile_buckets(tickets.select("user_id", "price"), "price", n)


def top_stations(tickets: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent boarding stations with their ticket counts."""
    return top_values(tickets, "station", n)


def lump_rare_stations(tickets: DataFrame, n: int = 5) -> DataFrame:
    """Every ticket, its station replaced by 'Other' outside the top ``n``."""
    kept = tickets.select("user_id", "station", "platform", "sked_dep_time", "class", "price")
    return lump_rare_values(kept, "station", n)


def service_day_spine(dates: DataFrame, seed: int = 42) -> DataFrame:
    """One row per calendar day from the first to the last ``date``.

    ``rnd`` is a keyed hash of the day, so it is the same on every run and
    partitioning; ``row_id`` is the day number, unique and increasing.
    """
    bounds = dates.agg(F.min("date").alias("start"), F.max("date").alias("end")).where(
        F.col("start").isNotNull())
    days = date_spine(bounds, "start", "end")
    return days.select(
        "day",
        keyed_uniform(["day"], seed).alias("rnd"),
        F.unix_date("day").cast("bigint").alias("row_id"))


def priced_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with a price, passenger names in title case."""
    return drop_null_rows(tickets, ["price"]).select(
        "user_id", title_case("full_name").alias("full_name"), "class", "price")


def class_revenue_pivot(tickets: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Revenue per year, quarter and station, one column per travel class."""
    dated = tickets.where(F.col("date").isNotNull()).select(
        F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        "station", "class", "price")
    return pivot_sum(dated, ["year", "quarter", "station"], "class", "price", classes)


def name_space_fill(tickets: DataFrame) -> DataFrame:
    """Distinct passenger names, spaces filled with the name's rarest character."""
    names = tickets.where(F.col("full_name").isNotNull()).select("full_name").distinct()
    return names.select("full_name", fill_spaces_with_rarest("full_name").alias("filled"))


# -- DuckDB statements of the same results, used as test oracles ---------------

_TICKETS = "(SELECT * FROM ({ticket_records}))"

PASSENGER_DIFFERENCE_SQL = """
WITH t AS {tickets},
a AS (SELECT user_id FROM t WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'),
b AS (SELECT user_id FROM t WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-07-31')
SELECT user_id FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id IS NOT DISTINCT FROM a.user_id)
"""

PASSENGER_SYMMETRIC_DIFFERENCE_SQL = """
WITH t AS {tickets},
a AS (SELECT user_id FROM t WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'),
b AS (SELECT user_id FROM t WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-07-31')
SELECT user_id FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id IS NOT DISTINCT FROM a.user_id)
UNION ALL
SELECT user_id FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.user_id IS NOT DISTINCT FROM b.user_id)
"""

TICKET_PRICE_QUANTILES_EXACT_SQL = """
WITH t AS {tickets},
p AS (SELECT price, row_number() OVER (ORDER BY price) AS r, count(*) OVER () AS n
      FROM t WHERE price IS NOT NULL),
q AS (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS probability)
SELECT CAST(q.probability AS DOUBLE) AS probability, p.price
FROM q JOIN p ON p.r = greatest(1, CAST(ceil(q.probability * p.n) AS BIGINT))
"""

TOP_STATIONS_SQL = """
WITH t AS {tickets}
SELECT station, count(station) AS cnt FROM t GROUP BY station
ORDER BY cnt DESC, station ASC NULLS FIRST LIMIT 5
"""

LUMP_RARE_STATIONS_SQL = """
WITH t AS {tickets},
top AS (SELECT station FROM (""" + TOP_STATIONS_SQL.replace("{tickets}", "{tickets2}") + """)
        WHERE station IS NOT NULL)
SELECT user_id, CASE WHEN station IN (SELECT station FROM top) THEN station ELSE 'Other' END AS station,
       platform, sked_dep_time, class, price
FROM t
"""

CLASS_REVENUE_PIVOT_SQL = """
WITH t AS {tickets}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, station,
       sum(CASE WHEN class = 'VIP' THEN price END) AS VIP,
       sum(CASE WHEN class = 'STANDART' THEN price END) AS STANDART,
       sum(CASE WHEN class = 'ECONOM' THEN price END) AS ECONOM
FROM t WHERE date IS NOT NULL GROUP BY ALL
"""

PRICED_TICKETS_SQL = """
WITH t AS {tickets}
SELECT user_id,
       CASE WHEN full_name IS NULL THEN NULL ELSE array_to_string(list_transform(
           string_split(lower(full_name), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END
         AS full_name,
       class, price
FROM t WHERE price IS NOT NULL
"""

NAME_SPACE_FILL_SQL = """
WITH t AS {tickets},
n AS (SELECT DISTINCT full_name FROM t WHERE full_name IS NOT NULL),
ch AS (SELECT full_name,
              unnest(string_split(replace(full_name, ' ', ''), '')) AS c,
              generate_subscripts(string_split(replace(full_name, ' ', ''), ''), 1) AS pos
       FROM n),
cnt AS (SELECT full_name, c, count(*) AS k, min(pos) AS first_pos FROM ch WHERE c <> ''
        GROUP BY ALL),
best AS (SELECT full_name, arg_min(c, k * 1000000 + first_pos) AS c FROM cnt GROUP BY full_name)
SELECT n.full_name,
       CASE WHEN best.c IS NULL THEN n.full_name ELSE replace(n.full_name, ' ', best.c) END
         AS filled
FROM n LEFT JOIN best USING (full_name)
"""


def oracle(sql: str, ticket_records_sql: str) -> str:
    """Fills the ticket-records subquery into one of the statements above."""
    tickets = _TICKETS.format(ticket_records=ticket_records_sql)
    return sql.replace("{tickets2}", tickets).replace("{tickets}", tickets)
