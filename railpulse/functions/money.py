"""Arithmetic and packing helpers for money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prorate(amount: Column, percent: Column) -> Column:
    """``percent`` per cent of ``amount``: amount * percent / 100."""
    return amount * percent / F.lit(100)


def pack_struct(**fields: Column) -> Column:
    """Bundles named values into one struct column, in the given order."""
    return F.struct(*[v.alias(k) for k, v in fields.items()])
