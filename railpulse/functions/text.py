"""Text helpers as built-in Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(text: Column | str, needle: Column | str) -> Column:
    """Literal, case-sensitive substring test; regex characters are plain text."""
    return _col(text).contains(_col(needle))


def count_substring(text: Column | str, needle: Column | str) -> Column:
    """Non-overlapping literal occurrences of ``needle`` in ``text``, left to right.

    Uses the length lost when every occurrence is removed.  Null text gives
    null; an empty needle gives null rather than dividing by zero.
    """
    t, n = _col(text), _col(needle)
    lost = F.length(t) - F.length(F.replace(t, n, F.lit("")))
    return F.when(F.length(n) > 0, (lost / F.length(n)).cast("int"))


def title_case(c: Column | str) -> Column:
    """First letter of each word upper case, the rest lower case.

    Words are parted by white space of any kind, which is kept.
    """
    parts = F.regexp_extract_all(_col(c), F.lit(r"(?U)\s+|\S+"), F.lit(0))
    return F.array_join(F.transform(parts, F.initcap), "")


def fill_spaces_with_rarest(c: Column | str) -> Column:
    """Replaces every space with the least frequent other character of the text.

    Characters are counted by code point and case-sensitively; ties go to the
    character seen first.  Null, empty or all-space text is returned unchanged.
    The whole computation stays in the JVM through higher-order functions.
    """
    s = _col(c)
    chars = F.regexp_extract_all(F.replace(s, F.lit(" "), F.lit("")), F.lit("(?s)(.)"), 1)
    scored = F.transform(
        F.array_distinct(chars),
        lambda ch, i: F.struct(
            F.size(F.filter(chars, lambda x: x == ch)).alias("n"),
            i.alias("pos"),
            ch.alias("ch"),
        ),
    )
    rarest = F.array_min(scored).getField("ch")
    return F.when(F.size(chars) > 0, F.replace(s, F.lit(" "), rarest)).otherwise(s)
