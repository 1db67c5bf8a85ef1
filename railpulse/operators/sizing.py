"""The size check that guards broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_BROADCAST_ROWS = 100_000


def require_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> None:
    """Raises ``ValueError`` if ``df`` has more than ``max_rows`` rows; counts no further."""
    if df.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"the table has more than {max_rows} rows, too many to broadcast")
