"""Set operations on whole rows: union, intersection and difference, each row once.

All three run as hash aggregates or semi/anti joins on every column,
NULL equal to NULL, as SQL set operators define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in either input, once each."""
    return a.unionByName(b.select(*a.columns)).distinct()


def common_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in both inputs, once each."""
    return a.intersect(b.select(*a.columns))


def rows_only_in(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that ``b`` lacks."""
    return a.subtract(b.select(*a.columns))
