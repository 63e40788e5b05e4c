"""Global row numbers without pulling a table into one partition.

``row_number().over(Window.orderBy(...))`` moves every row to a single task.
Here the table is range-partitioned and sorted by Spark, each row takes its
position inside its partition from ``monotonically_increasing_id`` (whose high
bits are the partition index), and a tiny per-partition count table turns
those into global positions. The count table has one row per partition, so
broadcasting it is always safe.

The sorted, id-stamped rows are checkpointed before they are used twice, so
the counts and the numbering read the same materialised partitions even if a
lost executor forces a recomputation (a new range sample could otherwise
move boundaries between the two uses).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.sources.storage import materialize

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``, numbering rows from 1 in ``order``.

    ``order`` should be a total order (end it with a unique key) so that the
    numbering is deterministic.
    """
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.withColumns(
        {"_part": F.shiftright("_row_id", 33), "_pos": F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS))}
    )
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1)).drop(
        "_row_id", "_part", "_pos", "_offset"
    )
