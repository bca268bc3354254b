"""Sort specifications for choosing a survivor among versions of a key.

A NULL version loses to any non-NULL version in both directions, so the
newest-first order puts NULLs last when descending and the oldest-first
order puts them last when ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def newest_first(order: Sequence[str | Column]) -> list[Column]:
    """Descending on every column, NULLs last."""
    return [_col(c).desc_nulls_last() for c in order]


def oldest_first(order: Sequence[str | Column]) -> list[Column]:
    """Ascending on every column, NULLs last."""
    return [_col(c).asc_nulls_last() for c in order]
