"""Every job of the library by name, for the command line and the dashboard refresh."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans import activity, dashboard, grid, merges, models, network, quality, ride_stats, technicians

JOBS: dict[str, Callable[..., DataFrame]] = {
    "ranked_cells": grid.ranked_cells,
    "cell_day_rides": grid.cell_day_rides,
    "cell_day_swaps": grid.cell_day_swaps,
    "cell_metrics": grid.cell_metrics,
    "map_layer": grid.map_layer,
    "map_layer_log": grid.map_layer_log,
    "map_center": grid.map_center,
    "cell_metrics_by_span": grid.cell_metrics_by_span,
    "busy_cells": grid.busy_cells,
    "distinct_cells": grid.distinct_cells,
    "cell_metrics_size_sweep": grid.cell_metrics_size_sweep,
    "cell_hour_profile": grid.cell_hour_profile,
    "cell_revenue_by_vehicle_type": grid.cell_revenue_by_vehicle_type,
    "technician_scores": technicians.technician_scores,
    "rebalance_moves": technicians.rebalance_moves,
    "technician_scores_min_moves": technicians.technician_scores_min_moves,
    "technician_scores_by_size": technicians.technician_scores_by_size,
    "technician_daily_scores": technicians.technician_daily_scores,
    "rebalance_flows": technicians.rebalance_flows,
    "technician_day_actions": technicians.technician_day_actions,
    "technician_workload": technicians.technician_workload,
    "technician_workload_min_days": technicians.technician_workload_min_days,
    "technician_metrics": technicians.technician_metrics,
    "technician_table": technicians.technician_table,
    "technician_table_sorted": technicians.technician_table_sorted,
    "action_duration": technicians.action_duration,
    "rebalance_followup_rides": technicians.rebalance_followup_rides,
    "price_points": ride_stats.price_points,
    "price_fit": ride_stats.price_fit,
    "price_trend": ride_stats.price_trend,
    "histogram_hour": ride_stats.histogram_hour,
    "histogram_day_of_week": ride_stats.histogram_day_of_week,
    "histogram_distance": ride_stats.histogram_distance,
    "histogram_charge": ride_stats.histogram_charge,
    "histogram_log10_distance": ride_stats.histogram_log10_distance,
    "histogram_log10_charge": ride_stats.histogram_log10_charge,
    "histogram_date": ride_stats.histogram_date,
    "histogram_stacked": ride_stats.histogram_stacked,
    "approx_ride_quantiles": ride_stats.approx_ride_quantiles,
    "ingest_rides": quality.ingest_rides,
    "ingest_technician_actions": quality.ingest_technician_actions,
    "ingest_vehicles": quality.ingest_vehicles,
    "ingest_customers": quality.ingest_customers,
    "ingest_work_orders": quality.ingest_work_orders,
    "load_data_dictionary": quality.load_data_dictionary,
    "dictionary_conformance": quality.dictionary_conformance,
    "orphan_vehicle_references": quality.orphan_vehicle_references,
    "quarantine_summary": quality.quarantine_summary,
    "vehicle_activity": activity.vehicle_activity,
    "daily_fleet_summary": activity.daily_fleet_summary,
    "work_orders_daily": activity.work_orders_daily,
    "customer_ride_summary": activity.customer_ride_summary,
    "work_order_outliers": activity.work_order_outliers,
    "approx_cell_distinct_riders": activity.approx_cell_distinct_riders,
    "approx_daily_distinct_vehicles": activity.approx_daily_distinct_vehicles,
    "upsert_rides": merges.upsert_rides,
    "upsert_technician_actions": merges.upsert_technician_actions,
    "revenue_zones": network.revenue_zones,
    "cell_flow_rank": network.cell_flow_rank,
    "hotspot_clusters": models.hotspot_clusters,
    "charge_model": models.charge_model,
    "demand_forecast": models.demand_forecast,
    "dashboard_refresh": dashboard.dashboard_refresh,
    "technician_move_outcomes": technicians.technician_move_outcomes,
    "cell_swap_load": grid.cell_swap_load,
    "cell_rebalance_balance": technicians.cell_rebalance_balance,
    "technician_action_times": technicians.technician_action_times,
    "technician_scorecard": technicians.technician_scorecard,
    "ride_histograms": ride_stats.ride_histograms,
    "vehicle_last_position": activity.vehicle_last_position,
    "rider_retention": activity.rider_retention,
    "technician_shifts": technicians.technician_shifts,
    "cell_idle_time": activity.cell_idle_time,
    "battery_swap_cycles": activity.battery_swap_cycles,
    "rebalance_plan": models.rebalance_plan,
    "nightly_refresh": dashboard.nightly_refresh,
    "peak_vehicles_in_use": activity.peak_vehicles_in_use,
    "adaptive_cells": grid.adaptive_cells,
    "nearest_better_cell": technicians.nearest_better_cell,
    "tariff_changes": ride_stats.tariff_changes,
    "unexplained_moves": activity.unexplained_moves,
    "battery_swap_plan": activity.battery_swap_plan,
    "public_flow_export": network.public_flow_export,
    "rebalance_uplift": technicians.rebalance_uplift,
    "cell_day_forecast_backtest": models.cell_day_forecast_backtest,
    "repair_risk": models.repair_risk,
}


def run(spark: SparkSession, name: str, tables_dir: str, **params) -> DataFrame:
    """Build job ``name`` over the tables in ``tables_dir``."""
    return JOBS[name](spark, tables_dir, **params)
