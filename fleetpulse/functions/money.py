"""Order-independent sums of money and distance.

Double sums depend on the order rows arrive in, which changes between runs,
partitionings and engines. Revenue feeds rankings and sign tests, so charges
and distances are summed as whole millionths in a ``long`` and divided once.
The sum is then exact and identical however the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000


def micro_sql(column: str) -> str:
    """SQL for a value in whole millionths (half to even); NULL for NULL, NaN or overflow."""
    return f"try_cast(rint(`{column}` * 1000000D) AS BIGINT)"


def micro_units(x: Column) -> Column:
    """Value in whole millionths (half to even); NULL for NULL, NaN or overflow."""
    return F.rint(x * F.lit(float(MICRO))).try_cast("long")


def from_micro(total: Column) -> Column:
    return total / F.lit(float(MICRO))


def exact_sum_or_zero(x: Column) -> Column:
    """Sum of the non-NULL values, exact to a millionth; 0 over no values."""
    return from_micro(F.coalesce(F.sum(micro_units(x)), F.lit(0)))
