"""Column-level projections: rewriting some columns in place, excluding others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def project(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rewrites the named columns under their own names and passes the rest through, in order.

    Applying a cleaning rule this way previews it without writing anything.
    """
    return df.withColumns(dict(rules))


def exclude_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every column except the named ones (``SELECT * EXCEPT (...)``)."""
    return df.drop(*names)
