"""Readers for the fleet tables.

Tables live as ``<name>.parquet`` (a file or a folder of parts) under one base
directory, or as raw CSV exports. Both readers select the declared columns by
name and cast them, so downstream code sees one fixed schema. Column pruning
and filters still reach the Parquet scan because the cast is a plain
projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sources.schemas import DATA_DICTIONARY_HEADERS, SCHEMAS


# Exports whose quoted fields may hold line breaks.
FREE_TEXT = ("customers", "data_dictionary")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to the declared types."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one fleet table stored as Parquet under ``base_dir``.

    The declared schema is handed to the reader, so Parquet binds columns by
    name, no footer is read to infer types, and only the columns a query uses
    are scanned.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export of one fleet table.

    ``NA`` marks a missing value and a doubled quote escapes a quote inside a
    quoted field. Every field is read as text and cast by header name, so the
    column order of the file does not matter; white space inside fields is
    kept as written.
    """
    raw = (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", name in FREE_TEXT)  # other exports have one row a line, so a file can be split
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    if name == "data_dictionary":
        raw = raw.withColumnsRenamed({k: v for k, v in DATA_DICTIONARY_HEADERS.items() if k in raw.columns})
    return conform(raw, SCHEMAS[name])


def scan_rides(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, "rides")


def scan_technician_actions(spark: SparkSession, path: str) -> DataFrame:
    """Actions plus ``completed_date``, the wall-clock date of completion."""
    df = read_csv_export(spark, path, "technician_actions")
    return df.withColumn("completed_date", F.to_date("technician_action_completed_at_local_time"))


def scan_vehicles(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, "vehicles")


def scan_customers(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, "customers")


def scan_work_orders(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, "work_orders")


def scan_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, "data_dictionary")


class FleetTables:
    """Lazy accessors for the fleet tables of one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def rides(self) -> DataFrame:
        return self.table("rides")

    @property
    def technician_actions(self) -> DataFrame:
        return self.table("technician_actions")

    @property
    def vehicles(self) -> DataFrame:
        return self.table("vehicles")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def work_orders(self) -> DataFrame:
        return self.table("work_orders")

    @property
    def data_dictionary(self) -> DataFrame:
        return self.table("data_dictionary")
