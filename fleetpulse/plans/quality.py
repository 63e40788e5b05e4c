"""Ingest and data-quality jobs.

Each run of an ingest job writes ``curated`` and ``quarantine`` tables to a new
folder under ``output_dir`` (by default in the shared checkpoint location) and
returns the curated table as read back from storage. Running a job again gives
the tables of the current input; ``storage.latest_run`` finds the newest ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from fleetpulse.functions.joins import size_checked
from fleetpulse.operators import quality as q
from fleetpulse.sources import FleetTables, storage
from fleetpulse.sources.schemas import CUSTOMERS, DATA_DICTIONARY, SCHEMAS, VEHICLES, WORK_ORDERS

FLEET_TABLES = ("rides", "technician_actions", "vehicles", "customers", "work_orders")


def _with_reason(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("reason", StringType(), True)])


def _ingest(spark, output_dir, name, curated, quarantine, curated_schema, quarantine_schema, partition_by=None):
    target = storage.run_dir(spark, f"ingest_{name}", output_dir)
    storage.write_new(quarantine, f"{target}/quarantine")
    storage.write_new(curated, f"{target}/curated", partition_by, laid_out_already=True)
    return storage.read(spark, f"{target}/curated", curated_schema)


def ingest_rides(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curated rides, partitioned by start date; rides without a usable start position quarantined."""
    curated, quarantine = q.curate_rides(FleetTables(spark, tables_dir).rides)
    return _ingest(spark, output_dir, "rides", curated, quarantine, q.CURATED_RIDES, _with_reason(SCHEMAS["rides"]), ["start_date"])


def ingest_technician_actions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curated actions: standard types, one row per action id, unknown types quarantined."""
    curated, quarantine = q.curate_actions(FleetTables(spark, tables_dir).technician_actions)
    return _ingest(
        spark, output_dir, "technician_actions", curated, quarantine, q.CURATED_ACTIONS, _with_reason(SCHEMAS["technician_actions"])
    )


def ingest_vehicles(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Vehicle dimension, one row per vehicle id; conflicting types reported."""
    curated, conflicts = q.curate_vehicles(FleetTables(spark, tables_dir).vehicles)
    conflict_schema = StructType([VEHICLES["vehicle_id"], StructField("reason", StringType(), False)])
    return _ingest(spark, output_dir, "vehicles", curated, conflicts, VEHICLES, conflict_schema)


def ingest_customers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curated customers with tidy app versions; negative day counts reported."""
    curated, flagged = q.curate_customers(FleetTables(spark, tables_dir).customers)
    return _ingest(spark, output_dir, "customers", curated, flagged, CUSTOMERS, _with_reason(CUSTOMERS))


def ingest_work_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curated work orders with creation date and zero-minute flag; malformed ids reported."""
    curated, flagged = q.curate_work_orders(FleetTables(spark, tables_dir).work_orders)
    schema = StructType(
        [*WORK_ORDERS.fields, StructField("created_date", DateType(), True), StructField("is_zero", BooleanType(), True)]
    )
    return _ingest(spark, output_dir, "work_orders", curated, flagged, schema, _with_reason(WORK_ORDERS))


def load_data_dictionary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The data dictionary as a table, with the fleet table each row documents."""
    table = q.dictionary_table(FleetTables(spark, tables_dir).data_dictionary)
    target = f"{storage.run_dir(spark, 'data_dictionary', output_dir)}/curated"
    storage.write_new(table, target)
    schema = StructType([*DATA_DICTIONARY.fields, StructField("table_name", StringType(), True)])
    return storage.read(spark, target, schema)


def present_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(table_name, column_name, column_type)`` of the columns stored in each fleet table.

    Built from table metadata (a few dozen rows), not from table data.
    """
    rows = []
    for name in FLEET_TABLES:
        schema = spark.read.parquet(f"{tables_dir}/{name}.parquet").schema
        rows += [(name, f.name, f.dataType.simpleString().lower()) for f in schema.fields]
    schema = StructType(
        [StructField("table_name", StringType()), StructField("column_name", StringType()), StructField("column_type", StringType())]
    )
    return spark.createDataFrame(rows, schema)


def dictionary_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documented, missing and undocumented columns of every fleet table."""
    dictionary = FleetTables(spark, tables_dir).data_dictionary
    return q.dictionary_conformance(dictionary, present_columns(spark, tables_dir))


def orphan_vehicle_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids used in rides, actions or work orders but missing from the vehicle list."""
    t = FleetTables(spark, tables_dir)
    ids = size_checked(t.vehicles.select("vehicle_id").distinct())
    return q.orphan_vehicle_references(t.rides, t.technician_actions, t.work_orders, ids)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected or flagged by the ingest jobs, per table and reason."""
    t = FleetTables(spark, tables_dir)
    return q.quarantine_counts(t.rides, t.technician_actions, t.vehicles, t.customers, t.work_orders)


