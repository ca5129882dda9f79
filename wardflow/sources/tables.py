"""Reading and writing layer tables, and holding rows to a declared layout."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.cleaning import fit_width
from wardflow.schemas import LOAD_COLUMNS, Column


def conform_to_schema(
    df: DataFrame,
    layout: Sequence[Column],
    strict: bool = False,
    by_position: bool = False,
    keep: Sequence[str] = (),
    table: str = "",
) -> DataFrame:
    """Holds rows to a table's declared column order, types and widths.

    Columns bind by name, or by position when ``by_position`` is set (as an
    ``INSERT ... SELECT`` without a column list does).  Text longer than its
    declared width becomes null, or fails the job when ``strict``.  Columns
    named in ``keep`` (load columns, for example) follow the layout unchanged.
    """
    names = [c.name for c in layout]
    if by_position:
        if len(df.columns) < len(names):
            raise ValueError(f"{table or 'table'} expects {len(names)} columns, got {len(df.columns)}")
        extra = df.columns[len(names):]
        df = df.toDF(*names, *extra)
    exprs = []
    for c in layout:
        value = F.col(c.name)
        if df.schema[c.name].dataType != c.dtype:
            value = value.cast(c.dtype)
        if c.width is not None:
            value = fit_width(value, c.width, f"{table}.{c.name}" if table else c.name, strict)
        exprs.append(value.alias(c.name))
    exprs += [F.col(k) for k in keep if k in df.columns]
    return df.select(*exprs)


def load_columns_of(df: DataFrame) -> list[str]:
    return [c for c in LOAD_COLUMNS if c in df.columns]


def table_scan(spark: SparkSession, path: str, drop_load: bool = False) -> DataFrame:
    """Reads a whole Parquet table; optionally without its load columns."""
    df = spark.read.parquet(path)
    return df.drop(*LOAD_COLUMNS) if drop_load else df


def insert_select(df: DataFrame, path: str, layout: Sequence[Column], strict: bool = False, once_by: Sequence[str] = ()) -> None:
    """Appends a query result by position after holding it to the layout.

    With ``once_by``, rows whose values in those columns the table holds
    already are left out (null equals null), so a rerun adds nothing, and a run
    that broke off can be repeated.
    """
    rows = conform_to_schema(df, layout, strict=strict, by_position=True, keep=LOAD_COLUMNS)
    if once_by:
        held = df.sparkSession.read.schema(rows.schema).parquet(path).select(*[F.col(c).alias(f"_held_{c}") for c in once_by])
        rows = rows.join(held, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in once_by]), "left_anti")
    rows.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replaces a table's contents, so a rerun never duplicates rows."""
    df.write.mode("overwrite").parquet(path)
