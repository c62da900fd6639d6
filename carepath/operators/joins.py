"""Join helpers: broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is known to stay under ``max_rows``.

    ``row_bound`` must be an upper bound computed from the inputs (for
    example a lookup's row count). Beyond the limit the frame is returned
    unchanged and Spark plans an ordinary shuffle join (or AQE switches to a
    broadcast at run time if the actual size turns out small).
    """
    return F.broadcast(df) if row_bound <= max_rows else df
