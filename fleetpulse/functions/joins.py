"""Lookup joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.storage import materialize

# A lookup side of at most this many rows is broadcast to every task. Above it
# the join shuffles both sides, and adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


def size_checked(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The table is checkpointed before counting, so the count does not make later
    stages compute it a second time. Beyond the limit the plain DataFrame is
    returned and Spark picks a shuffle join.
    """
    kept = materialize(df)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept
