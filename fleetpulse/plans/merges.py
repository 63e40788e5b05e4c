"""Batch upserts: replay a table through the incremental merge in row-order batches.

Useful to backfill a curated table with the same code path the streams use;
the result equals a one-off ingest of the whole table whatever the split.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources import FleetTables, storage
from fleetpulse.streaming import merge

def row_order_batches(table: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split a stored Parquet table into ``batches`` consecutive parts of near-equal row counts.

    Rows are taken by file name and by their place in the file; one row for
    each file is gathered to number them. A part reads only the files that hold
    its rows.
    """
    places = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    placed = table.select("*", *places)
    sizes = sorted(placed.groupBy("_file").count().collect())
    starts = list(accumulate((n for _, n in sizes), initial=0))
    firsts = [(file, start) for (file, _), start in zip(sizes, starts)]
    numbered = placed.join(F.broadcast(table.sparkSession.createDataFrame(firsts, "_file string, _first long")), "_file")
    batches, rows = int(batches), max(starts[-1], 1)
    part = f"(_first + _row) * {batches} div {rows}"
    for b in range(batches):
        held = [f for (f, n), start in zip(sizes, starts) if start * batches // rows <= b <= (start + n - 1) * batches // rows]
        yield numbered.where(F.col("_file").isin(held)).where(f"{part} = {b}").select(table.columns)


def upsert_rides(spark: SparkSession, tables_dir: str, batches: int = 4, output_dir: str | None = None) -> DataFrame:
    """Merge the ride table batch by batch into an empty curated table, inserting only new rides."""
    target = output_dir or storage.fresh_dir(spark, "upsert_rides")
    for part in row_order_batches(FleetTables(spark, tables_dir).rides, batches):
        merge.merge_rides(part, f"{target}/curated", f"{target}/quarantine")
    return merge.read_rides(spark, f"{target}/curated")


def upsert_technician_actions(spark: SparkSession, tables_dir: str, batches: int = 4, output_dir: str | None = None) -> DataFrame:
    """Merge the action table batch by batch; completed rows replace open snapshots."""
    target = output_dir or storage.fresh_dir(spark, "upsert_technician_actions")
    for part in row_order_batches(FleetTables(spark, tables_dir).technician_actions, batches):
        merge.merge_actions(part, f"{target}/log", f"{target}/quarantine")
    return merge.read_actions(spark, f"{target}/log")
