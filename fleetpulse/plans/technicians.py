"""Technician jobs over the fleet tables of a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import cells
from fleetpulse.operators import technicians as tech
from fleetpulse.sources import FleetTables

SIZE = cells.DEFAULT_SIZE
HOURS = cells.DEFAULT_HOURS


def technician_scores(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = SIZE, hours=HOURS) -> DataFrame:
    """Each technician's rebalances scored by the revenue gain they made."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_scores(t.rides, t.technician_actions, cell_size_mdeg, hours)


def rebalance_moves(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = SIZE, hours=HOURS) -> DataFrame:
    """Every rebalance with its cells, their values and the gain."""
    t = FleetTables(spark, tables_dir)
    return tech.rebalance_moves(t.rides, t.technician_actions, cell_size_mdeg, hours)


def technician_scores_min_moves(spark: SparkSession, tables_dir: str, k: int = 3, cell_size_mdeg: int = SIZE, hours=HOURS) -> DataFrame:
    """Scores of technicians with at least ``k`` rebalances."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_scores_min_moves(t.rides, t.technician_actions, k, cell_size_mdeg, hours)


def technician_scores_by_size(spark: SparkSession, tables_dir: str, sizes=range(1, 11), hours=HOURS) -> DataFrame:
    """Technician scores at cell sizes 1 to 10 millidegrees."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_scores_by_size(t.rides, t.technician_actions, sizes, hours)


def technician_daily_scores(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = SIZE, hours=HOURS) -> DataFrame:
    """Daily score series per technician."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_daily_scores(t.rides, t.technician_actions, cell_size_mdeg, hours)


def rebalance_flows(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = SIZE, hours=HOURS) -> DataFrame:
    """Rebalance flows between pickup and drop-off cells."""
    t = FleetTables(spark, tables_dir)
    return tech.rebalance_flows(t.rides, t.technician_actions, cell_size_mdeg, hours)


def technician_day_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily action counts per technician and type."""
    return tech.technician_day_actions(FleetTables(spark, tables_dir).technician_actions)


def technician_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload per technician and action type."""
    return tech.technician_workload(FleetTables(spark, tables_dir).technician_actions)


def technician_workload_min_days(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Workload rows with at least ``k`` active days."""
    return tech.technician_workload_min_days(FleetTables(spark, tables_dir).technician_actions, k)


def technician_metrics(
    spark: SparkSession,
    tables_dir: str,
    exclude_low_contributors: bool = True,
    cell_size_mdeg: int = SIZE,
    hours=HOURS,
    min_rebalances: int = tech.MIN_REBALANCES,
) -> DataFrame:
    """Long scorecard behind the technician bar charts."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_metrics(
        t.rides,
        t.technician_actions,
        exclude_low_contributors,
        min_rebalances=min_rebalances,
        cell_size_mdeg=cell_size_mdeg,
        hours=hours,
    )


def technician_scorecard(
    spark: SparkSession,
    tables_dir: str,
    exclude_low_contributors: bool = True,
    min_rebalances: int = tech.MIN_REBALANCES,
    separator: str = "<br>",
    cell_size_mdeg: int = SIZE,
    hours=HOURS,
) -> DataFrame:
    """Technician metrics in display order, with wrapped column headers."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_scorecard(
        t.rides,
        t.technician_actions,
        exclude_low_contributors,
        separator,
        min_rebalances=min_rebalances,
        cell_size_mdeg=cell_size_mdeg,
        hours=hours,
    )


def technician_table(
    spark: SparkSession,
    tables_dir: str,
    exclude_low_contributors: bool = True,
    cell_size_mdeg: int = SIZE,
    hours=HOURS,
    min_rebalances: int = tech.MIN_REBALANCES,
) -> DataFrame:
    """Wide scorecard, one row per technician."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_table(
        t.rides,
        t.technician_actions,
        exclude_low_contributors,
        min_rebalances=min_rebalances,
        cell_size_mdeg=cell_size_mdeg,
        hours=hours,
    )


def technician_table_sorted(
    spark: SparkSession,
    tables_dir: str,
    column: str = "total_score",
    descending: bool = True,
    exclude_low_contributors: bool = True,
    cell_size_mdeg: int = SIZE,
    hours=HOURS,
) -> DataFrame:
    """Wide scorecard ordered by one column, with the row position."""
    table = technician_table(spark, tables_dir, exclude_low_contributors, cell_size_mdeg, hours)
    return tech.sort_table_by_column(table, column, descending)


def action_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each completed action took."""
    return tech.action_duration(FleetTables(spark, tables_dir).technician_actions)


def rebalance_followup_rides(spark: SparkSession, tables_dir: str, hours_after: int = 24) -> DataFrame:
    """Rides each rebalanced scooter took in the next day."""
    t = FleetTables(spark, tables_dir)
    return tech.rebalance_followup_rides(t.technician_actions, t.rides, hours_after)


def technician_move_outcomes(spark: SparkSession, tables_dir: str, hours_after: int = 24) -> DataFrame:
    """How often each technician's rebalances were followed by a ride."""
    t = FleetTables(spark, tables_dir)
    return tech.technician_move_outcomes(t.technician_actions, t.rides, hours_after)


def cell_rebalance_balance(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = SIZE, hours=HOURS) -> DataFrame:
    """Rebalances leaving and arriving per cell, with the cell's revenue value."""
    t = FleetTables(spark, tables_dir)
    return tech.cell_rebalance_balance(t.rides, t.technician_actions, cell_size_mdeg, hours)


def technician_action_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each technician's completed actions take, per action type."""
    return tech.technician_action_times(FleetTables(spark, tables_dir).technician_actions)


def technician_shifts(spark: SparkSession, tables_dir: str, gap_hours: float = 4.0) -> DataFrame:
    """Each technician's work shifts with output and busy time."""
    return tech.technician_shifts(FleetTables(spark, tables_dir).technician_actions, gap_hours)


def nearest_better_cell(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = SIZE, hours=HOURS) -> DataFrame:
    """For each rebalance that gained nothing, the nearest cell that earns more than its pickup cell."""
    t = FleetTables(spark, tables_dir)
    return tech.nearest_better_cell(t.rides, t.technician_actions, cell_size_mdeg, hours)


def rebalance_uplift(spark: SparkSession, tables_dir: str, cell_size_mdeg: int = SIZE) -> DataFrame:
    """Rides after each technician's rebalances, beside those of scooters left standing there."""
    t = FleetTables(spark, tables_dir)
    return tech.rebalance_uplift(t.technician_actions, t.rides, cell_size_mdeg)
