"""Sorts with explicit null placement: nulls go last in both directions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_key(df: DataFrame, key: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Ascending text order by character code, so ``P1000`` precedes ``P999``."""
    return df.orderBy(F.asc_nulls_last(key), *[F.asc_nulls_last(c) for c in tie_breakers])


def sort_by_measure(df: DataFrame, column: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Descending order on a measure, ties broken ascending."""
    return df.orderBy(F.desc_nulls_last(column), *[F.asc_nulls_last(c) for c in tie_breakers])


def sort_by_date(df: DataFrame, column: str, newest_first: bool = True) -> DataFrame:
    """Newest or oldest first; nulls last either way."""
    order = F.desc_nulls_last(column) if newest_first else F.asc_nulls_last(column)
    return df.orderBy(order)
