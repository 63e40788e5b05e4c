"""Ride statistics jobs: price scatter, fit, trend band and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.joins import size_checked
from fleetpulse.operators import ride_stats as rs
from fleetpulse.operators.quality import curate_vehicles
from fleetpulse.sources import FleetTables


def _inputs(spark: SparkSession, tables_dir: str):
    t = FleetTables(spark, tables_dir)
    return t.rides, size_checked(rs.vehicle_type_pairs(t.vehicles))


def price_points(spark: SparkSession, tables_dir: str, max_miles: float = 100.0) -> DataFrame:
    """Distance and charge of every ride up to ``max_miles`` (100) with its vehicle type."""
    return rs.price_points(*_inputs(spark, tables_dir), max_miles)


def price_fit(spark: SparkSession, tables_dir: str, max_miles: float = 100.0) -> DataFrame:
    """Least-squares fit of charge on distance per vehicle type."""
    return rs.agg_price_fit(price_points(spark, tables_dir, max_miles))


def price_trend(spark: SparkSession, tables_dir: str, points: int = rs.TREND_POINTS) -> DataFrame:
    """Fitted line with a 95% confidence band for the mean, per vehicle type."""
    return rs.price_trend(price_fit(spark, tables_dir), points)


def _histogram(variable: str):
    def job(spark: SparkSession, tables_dir: str, bin_width: float = 1.0, max_miles: float = 100.0) -> DataFrame:
        return rs.ride_histogram(*_inputs(spark, tables_dir), variable, bin_width, max_miles)

    job.__name__ = f"histogram_{variable}"
    job.__doc__ = f"Ride counts by {variable.replace('_', ' ')}, split by vehicle type."
    return job


histogram_hour = _histogram("hour")
histogram_day_of_week = _histogram("day_of_week")
histogram_distance = _histogram("distance")
histogram_charge = _histogram("charge")
histogram_log10_distance = _histogram("log10_distance")
histogram_log10_charge = _histogram("log10_charge")
histogram_date = _histogram("date")


def histogram_stacked(
    spark: SparkSession, tables_dir: str, variable: str = "hour", bin_width: float = 1.0, max_miles: float = 100.0
) -> DataFrame:
    """Histogram of a ride variable (the hour by default) with the stacked bar extents of each vehicle type."""
    return rs.stack_histogram(rs.ride_histogram(*_inputs(spark, tables_dir), variable, bin_width, max_miles))


def ride_histograms(
    spark: SparkSession, tables_dir: str, bin_width: float = 1.0, max_miles: float = 100.0
) -> DataFrame:
    """Stacked histograms of all five ride variables at any bin width."""
    return rs.ride_histograms(*_inputs(spark, tables_dir), bin_width, max_miles)


def approx_ride_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distance and charge percentiles per vehicle type."""
    points = price_points(spark, tables_dir)
    return rs.approx_ride_quantiles(points)


def tariff_changes(spark: SparkSession, tables_dir: str, min_drop: float = 0.2) -> DataFrame:
    """Tariff periods per vehicle type, found in the charges themselves."""
    t = FleetTables(spark, tables_dir)
    types = size_checked(curate_vehicles(t.vehicles)[0].select("vehicle_id", "vehicle_type"))
    return rs.tariff_changes(t.rides, types, min_drop)
