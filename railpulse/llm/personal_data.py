"""Personal data in texts: known formats first, then identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are matched by format.
They seed a bootstrapped search: the word before and the word after each one are
patterns; a pattern is trusted by the share of all its places in the corpus that
hold known personal data; an identifier of unknown format that stands in trusted
patterns is personal data too, and raises the patterns it stands in elsewhere.
Everything is DataFrame work, without Python code on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.session import work_root

KINDS = ("email", "ip", "card", "phone")

# The formats, written so that a failed start is never tried again inside a run
# of the same characters: long texts take linear time.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Anything that may name a person: a token with a digit or an at sign.
    "other": r"(?<![\w@./-])(?=[A-Za-z_./-]*+[0-9@])\w[\w@./-]+\w",
}
_NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+", "other": None}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 64


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(k: Column) -> Column:
        digit = F.ascii(F.substring(digits, -k, F.lit(1))) - 48
        doubled = digit * F.when(k % 2 == 0, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda sum_, k: sum_ + value(k))
    return total % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.length(digits)
    return (F.when(kind == "ip", found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.when(size.between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", size.between(8, 15))
            .otherwise(True))


def _matches(text: Column, kind: str) -> Column:
    """Every match of a format with the length of the text since the match before it."""
    pattern = FORMATS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def describe(value: Column, k: Column) -> Column:
        before, after = F.get(gaps, k), F.get(gaps, k + 1)
        left = F.regexp_extract(F.substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS),
                                r"(?<!\S)(\S+)\s*$", 1)
        right = F.regexp_extract(F.substring(after, 1, _CONTEXT_CHARS), r"^\S*\s+(\S+)", 1)
        return F.struct(F.lit(kind).alias("kind"), k.alias("k"), value.alias("value"),
                        F.length(before).alias("gap"), F.lower(left).alias("left"),
                        F.lower(right).alias("right"))

    needed = _NEEDS[kind]
    likely = text.contains(needed) if needed else text.rlike("[0-9@]")
    return F.when(likely & (F.size(found) > 0), F.transform(found, describe))


def locate(documents: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per match, and one with a null kind for each document: ``row``, id, ``kind``,
    ``value``, ``start``, ``end``, ``left`` and ``right``.

    Positions count code points, ``end`` is exclusive.  ``other`` tokens that
    touch a match of a known kind are left out.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    every = F.concat(F.array(F.struct(
        F.lit(None).cast("string").alias("kind"), F.lit(0).alias("k"),
        F.lit(None).cast("string").alias("value"), F.lit(0).alias("gap"),
        F.lit(None).cast("string").alias("left"), F.lit(None).cast("string").alias("right"))),
        *[F.coalesce(_matches(content, kind), F.array()) for kind in FORMATS])
    rows = (documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), every
                             .alias("found"))
            .select("row", id_col, F.explode("found").alias("m")).select("row", id_col, "m.*"))
    before = Window.partitionBy("row", "kind").orderBy("k")
    placed = (rows.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0)))
                              .over(before))
              .withColumn("start", F.col("end") - F.length("value"))
              .where(F.col("kind").isNull() | _valid(F.col("kind"), F.col("value"))))
    known = F.col("kind").isin(*KINDS)
    order = Window.partitionBy("row").orderBy("start", F.col("kind") == "other")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return (placed.withColumn("_reach", F.max(F.when(known, F.col("end"))).over(earlier))
            .withColumn("_next", F.min(F.when(known, F.col("start"))).over(later))
            .where(F.col("kind").isNull() | known
                   | ((F.coalesce("_reach", F.lit(0)) <= F.col("start"))
                      & F.coalesce(F.col("_next") >= F.col("end"), F.lit(True))))
            .drop("k", "gap", "_reach", "_next"))


def _patterns() -> Column:
    sides = [F.when(F.col(side) != "", F.struct(F.lit(side).alias("side"), F.col(side).alias("word")))
             for side in ("left", "right")]
    return F.explode(F.array_compact(F.array(*sides))).alias("pattern")


def discover(located: DataFrame, documents: DataFrame, text: str = "text",
             least_support: int = 5, least_precision: float = 0.5,
             least_score: float = 0.8) -> DataFrame:
    """``(value, found_kind)`` of unknown identifiers that trusted contexts mark as personal.

    A pattern needs ``least_support`` different known values and, of all places
    of its word in the corpus, a share of at least ``least_precision`` next to
    known values.  An identifier's score is the chance that at least one of its
    patterns is right; it takes the kind of its best pattern.  The search ends
    when a round finds no more identifiers than the one before.
    """
    edges = (located.where("kind IS NOT NULL").select("kind", "value", _patterns())
             .select("kind", "value", "pattern.*")
             .groupBy("kind", "value", "side", "word").agg(F.count("*").alias("n")))
    # Patterns that too few known or unknown values share can never qualify.
    shared = edges.groupBy("side", "word").agg(F.countDistinct("value").alias("values")).where(
        F.col("values") >= least_support)
    words = (documents.select(F.explode(F.split(F.lower(F.col(text)), r"\s+")).alias("word"))
             .groupBy("word").agg(F.count("*").alias("total")))
    graph = edges.join(shared.join(words, "word"), ["side", "word"]).checkpoint()
    unknown = graph.where("kind = 'other'")
    accepted = unknown.select("value", F.col("kind").alias("found_kind")).limit(0)
    n_accepted = 0
    while True:
        known = (graph.join(accepted, "value", "left")
                 .withColumn("as_kind", F.when(F.col("kind") == "other", F.col("found_kind"))
                             .otherwise(F.col("kind"))).where("as_kind IS NOT NULL"))
        by_kind = known.groupBy("side", "word", "as_kind").agg(
            F.sum("n").alias("n"), F.count("*").alias("support"), F.max("total").alias("total"))
        trusted = (by_kind.groupBy("side", "word")
                   .agg((F.sum("n") / F.max("total")).alias("precision"),
                        F.sum("support").alias("support"), F.max_by("as_kind", "n").alias("as_kind"))
                   .where((F.col("support") >= least_support)
                          & (F.col("precision") >= least_precision)))
        miss = F.greatest(F.lit(1e-9), 1 - F.col("precision"))
        found = (unknown.join(trusted, ["side", "word"]).groupBy("value")
                 .agg((1 - F.exp(F.sum(F.log(miss)))).alias("score"),
                      F.max_by("as_kind", F.struct("precision", "as_kind")).alias("found_kind"))
                 .where(F.col("score") >= least_score).select("value", "found_kind").checkpoint())
        n_found = found.count()
        if n_found <= n_accepted:
            return accepted
        accepted, n_accepted = found, n_found


def find_personal_data(documents: DataFrame, id_col: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row per document: id, ``known`` and ``spans``, arrays of ``(kind, start, end)``.

    ``known`` holds the matches by format, ``spans`` those and the discovered
    ones; both go by kind (e-mail, IP, card, phone), then start.  Matches of
    different kinds may overlap.  A null or empty text gives empty arrays;
    repeated rows give one result each.  Further columns are not read.
    """
    work_root(documents.sparkSession)
    located = locate(documents, id_col, text).checkpoint()
    found = discover(located, documents, text)
    rank = {kind: F.lit(k) for k, kind in enumerate(KINDS)}
    order = reduce(lambda so_far, kind: so_far.when(F.col("as_kind") == kind, rank[kind]),
                   KINDS[1:], F.when(F.col("as_kind") == KINDS[0], rank[KINDS[0]]))
    span = F.struct(order.alias("rank"), "start", "end", F.col("as_kind").alias("kind"))
    # Only tokens of unknown format are looked up; every document's own row has no value.
    plain_rows = located.where("kind IS NULL OR kind != 'other'").withColumn("as_kind", F.col("kind"))
    marked = plain_rows.unionByName(located.where("kind = 'other'").join(found, "value")
                                    .withColumnRenamed("found_kind", "as_kind"))
    grouped = marked.groupBy("row", id_col).agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") != "other", span))).alias("known"),
        F.sort_array(F.collect_list(F.when(F.col("as_kind").isNotNull(), span))).alias("spans"))
    plain = "transform({0}, s -> struct(s.kind, s.start, s.end)) AS {0}"
    return grouped.selectExpr(f"`{id_col}`", plain.format("known"), plain.format("spans"))


