"""Append-only feeds of table rows, change metadata, and rows a consumer has not processed yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.cleaning import utc_instant

# Identity of a raw row across layers: its file, its line and its arrival.
ROW_IDENTITY = ("src_file", "src_line", "landed_at")


def append_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream of the rows appended to a Parquet table; each consumer keeps its own checkpoint.

    A consumer's first run reads every existing file (the backfill), later
    runs only files added since, so there is no gap between the two.
    """
    return spark.readStream.schema(schema).parquet(path)


def change_metadata(feed: DataFrame) -> DataFrame:
    """Adds ``action`` (INSERT), ``is_update`` (false) and a stable ``row_id`` to feed rows.

    The row id is the table file's name and the row's position in it, so it
    differs between any two rows and is the same on every read.  Tables are
    only appended to, so every change is an insert.
    """
    return feed.select(
        *feed.columns,
        F.lit("INSERT").alias("action"),
        F.lit(False).alias("is_update"),
        F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string")).alias("row_id"),
    )


def rows_since(table: DataFrame, position: Column | str) -> DataFrame:
    """Rows that arrived at or after a position in arrival time (``landed_at``); text positions are UTC."""
    pos = utc_instant(position) if isinstance(position, str) else position
    return table.where(F.col("landed_at") >= pos)


def _per_file(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy(F.col("src_file").alias("_file")).agg(F.count(F.lit(1)).alias(alias))


def pending_rows(source: DataFrame, consumed: DataFrame, identity: Sequence[str] = ROW_IDENTITY) -> DataFrame:
    """Source rows whose identity the consumer's output does not hold yet; consumes nothing.

    Whole files are compared first by row count per file, which shuffles one
    row per file and partition; only files the consumer has not fully
    processed are compared row by row.
    """
    have = _per_file(source, "_have")
    done = _per_file(consumed, "_done")
    open_files = have.join(done, have["_file"].eqNullSafe(done["_file"]), "left").where(
        done["_done"].isNull() | (done["_done"] < have["_have"])
    ).select(have["_file"].alias("_file"))
    candidates = source.join(open_files, source["src_file"].eqNullSafe(open_files["_file"]), "left_semi")
    seen = consumed.select(*identity).join(open_files, consumed["src_file"].eqNullSafe(open_files["_file"]),
                                           "left_semi")
    cond = None
    for c in identity:
        test = candidates[c].eqNullSafe(seen[c])
        cond = test if cond is None else cond & test
    return candidates.join(seen, cond, "left_anti")


def pending_counts(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: the number of pending rows and whether there are any."""
    parts = []
    for entity, (source, consumed) in pairs.items():
        n = pending_rows(source, consumed).agg(F.count(F.lit(1)).alias("pending_rows"))
        parts.append(n.select(F.lit(entity).alias("entity"), (F.col("pending_rows") > 0).alias("has_pending"),
                              "pending_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
