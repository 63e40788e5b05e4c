"""Graph jobs over the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import network
from fleetpulse.sources import FleetTables, storage


def revenue_zones(spark: SparkSession, tables_dir: str, threshold: float = 50.0, cell_size_mdeg: int = 2, hours=(0, 24)) -> DataFrame:
    """Connected zones of adjacent high-earning cells."""
    return network.revenue_zones(FleetTables(spark, tables_dir).rides, threshold, cell_size_mdeg, hours)


def cell_flow_rank(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = 2) -> DataFrame:
    """PageRank of cells in the start-to-stop ride flow network."""
    return network.cell_flow_rank(FleetTables(spark, tables_dir).rides, cell_size_mdeg)


def public_flow_export(spark: SparkSession, tables_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    """Ride flows fit for publication: no group with fewer than ``k`` riders; one last row counts the rides held back.

    The released flows are written to the table ``flows`` in a new folder under
    ``output_dir``; the count of held-back rides is only returned.
    """
    flows, held_back = network.release_flows(FleetTables(spark, tables_dir).rides, k)
    target = f"{storage.run_dir(spark, 'public_flow_export', output_dir)}/flows"
    storage.write_new(flows, target)
    published = storage.read(spark, target, flows.schema)
    withheld = spark.range(1).selectExpr(
        *(f"CAST({held_back if f.name == 'rides' else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in flows.schema)
    )
    return published.unionByName(withheld)
