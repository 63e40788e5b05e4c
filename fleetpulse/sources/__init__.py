"""Table readers with declared schemas."""

from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.tables import (
    FleetTables,
    conform,
    read_csv_export,
    read_table,
    scan_customers,
    scan_data_dictionary,
    scan_rides,
    scan_technician_actions,
    scan_vehicles,
    scan_work_orders,
)

__all__ = [
    "SCHEMAS",
    "FleetTables",
    "conform",
    "read_csv_export",
    "read_table",
    "scan_customers",
    "scan_data_dictionary",
    "scan_rides",
    "scan_technician_actions",
    "scan_vehicles",
    "scan_work_orders",
]
