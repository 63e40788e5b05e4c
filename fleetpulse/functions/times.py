"""Wall-clock arithmetic that no time zone or daylight saving shifts."""

from __future__ import annotations

HOUR_MICROS = 3_600_000_000


def wall_micros_sql(column: str) -> str:
    """SQL for the microseconds from 1970 to a local time, read off its calendar fields."""
    return (
        f"(datediff(CAST({column} AS DATE), DATE'1970-01-01') * {24 * HOUR_MICROS}L + hour({column}) * {HOUR_MICROS}L"
        f" + minute({column}) * 60000000L + CAST(extract(SECOND FROM {column}) * 1000000 AS BIGINT))"
    )
