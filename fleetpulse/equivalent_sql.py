"""DuckDB SQL that states what a query returns, kept beside the query's code.

Each ``<query>.sql`` file computes the same rows as the Spark query of that
name with default parameters, over views named after the fleet tables. The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources

_FAMILIES = ("cells", "technicians", "ride_stats", "quality", "activity", "network", "models")


def equivalent_sql(name: str) -> str | None:
    """SQL text of query ``name``, or None when no SQL states its result."""
    for family in _FAMILIES:
        path = resources.files(f"fleetpulse.operators.{family}").joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def all_equivalent_sql() -> dict[str, str]:
    """Every query name with SQL, mapped to its text."""
    found = {}
    for family in _FAMILIES:
        for entry in resources.files(f"fleetpulse.operators.{family}").iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(found.items()))
