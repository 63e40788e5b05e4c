"""Shared-scooter fleet analytics on Spark.

Operators take and return Spark DataFrames and use built-in column
expressions, so Catalyst plans them and whole-stage code generation runs them.
"""

__version__ = "0.1.0"
