"""Versions of a keyed entity: current state, attribute history and resent copies.

Arrival order is the only order: a row is newer when its ``landed_at`` is
greater, then its ``src_file`` text, then its ``src_line``; a null in those
columns loses to any value.  Picking the newest row is ``max`` over a struct
whose first fields are that arrival key, which Spark aggregates partially
on the map side, so a key repeated a million times still costs one row per
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.sequences import lag_by_key

ARRIVAL_KEY = ("landed_at", "src_file", "src_line")


def newest_row(df: DataFrame, key: str, columns: Sequence[str] | None = None,
               count_as: str | None = None) -> DataFrame:
    """One row per non-null key: the latest arrival, with all its columns.

    ``count_as`` adds the number of rows that carried the key.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != key]
    payload = [c for c in cols if c not in ARRIVAL_KEY]
    order = F.struct(*[F.col(c) for c in ARRIVAL_KEY], *[F.col(c) for c in payload]).alias("_v")
    aggs = [F.max(order).alias("_v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    out = [key] + [F.col(f"_v.{c}").alias(c) for c in cols]
    if count_as:
        out.append(count_as)
    return picked.select(*out)


def current_state(cleaned: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Current-state dimension: newest version per id, ``updated_at`` and ``versions``."""
    picked = newest_row(cleaned, key, [*attributes, "landed_at"], count_as="versions")
    return picked.select(key, *attributes, F.col("landed_at").alias("updated_at"), "versions")


def merge_current_state(state: DataFrame, updates: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Upserts newly arrived cleaned rows into a current-state table.

    Arrival time only grows, so an update row counts only if it arrived
    after the id's current version (``updated_at``); rows merged before are
    therefore ignored and merging the same input again changes nothing.  An
    id keeps its row unless a later row arrived; new ids are inserted;
    ``versions`` adds the counted rows.
    """
    seen = state.select(F.col(key).alias("_k"), F.col("updated_at").alias("_seen"))
    fresh_rows = updates.join(seen, updates[key] == seen["_k"], "left").where(
        F.col("_seen").isNull() | (F.col("landed_at") > F.col("_seen"))).drop("_k", "_seen")
    fresh = current_state(fresh_rows, key, attributes)
    both = state.select(key, *attributes, "updated_at", "versions", F.lit(0).alias("_new")).unionByName(
        fresh.select(key, *attributes, "updated_at", "versions", F.lit(1).alias("_new"))
    )
    pick = F.max(F.struct("updated_at", "_new", *attributes)).alias("_v")
    merged = both.groupBy(key).agg(pick, F.sum("versions").alias("versions"))
    return merged.select(key, *[F.col(f"_v.{a}").alias(a) for a in attributes],
                         F.col("_v.updated_at").alias("updated_at"), F.col("versions").cast("bigint"))


def attribute_history(cleaned: DataFrame, key: str, attributes: Sequence[str],
                      slices: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Type-2 history: a new version whenever an attribute differs from the previous row of the id.

    Rows of one id are ordered by arrival; identical re-sent rows start
    nothing.  Each version carries ``valid_from`` (arrival of the row that
    started it), ``valid_to`` (start of the next version, null if none) and
    ``is_current``.  Previous and next rows come from ``lag_by_key``, so a
    very busy id is spread over many tasks.  ``keep`` names further columns
    of the starting row to return.
    """
    rows = cleaned.where(F.col(key).isNotNull())
    attrs = F.struct(*[F.col(a) for a in attributes])
    forward = [F.asc_nulls_first(c) for c in ARRIVAL_KEY]
    backward = [F.desc_nulls_last(c) for c in ARRIVAL_KEY]
    with_prev = lag_by_key(rows, key, forward, attrs, "_prev", slices)
    starts = with_prev.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs)).drop("_prev")
    with_next = lag_by_key(starts, key, backward, F.col("landed_at"), "valid_to", slices)
    return with_next.select(
        key, *attributes, F.col("landed_at").alias("valid_from"), "valid_to", *keep,
    ).withColumn("is_current", F.col("valid_to").isNull())


def version_on_day(rows: DataFrame, history: DataFrame, key: str, date: str, attributes: Sequence[str],
                   history_key: str) -> DataFrame:
    """Adds to each row the attributes that its key had at the end of a day (UTC), and their ``valid_from``.

    ``history`` comes from ``attribute_history`` with ``src_file`` and
    ``src_line`` kept, which order versions that began together.  A day before
    the first version takes the first one; a null key or date and an unknown
    key take nulls.  Versions are matched with distinct days only, so a key
    with very many rows costs no more than its calendar.
    """
    began = F.struct(F.col("valid_from"), F.col("src_file"), F.col("src_line"))
    payload = F.struct(*attributes, "valid_from")
    in_force = F.unix_micros("valid_from") < (F.unix_date("_day").cast("long") + 1) * 86_400_000_000
    days = rows.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(F.col(key).alias("_key"), F.col(date).alias("_day")).distinct()
    matched = days.join(history, F.col("_key") == F.col(history_key)).groupBy("_key", "_day").agg(
        F.max_by(payload, F.when(in_force, began)).alias("_last"), F.min_by(payload, began).alias("_first"))
    found = F.coalesce("_last", "_first")
    matched = matched.select("_key", "_day", *[found[c].alias(f"_v_{c}") for c in (*attributes, "valid_from")])
    joined = rows.join(matched, (F.col(key) == F.col("_key")) & (F.col(date) == F.col("_day")), "left")
    return joined.select(*rows.columns, *[F.col(f"_v_{c}").alias(c) for c in (*attributes, "valid_from")])


def repeats_of_earlier(rows: DataFrame, content: Sequence[str], key: str) -> DataFrame:
    """Adds ``repeated`` (an earlier arrival has the same content) and ``known`` (one has the same non-null key).

    Contents, which include the key, are compared by 64-bit hashes of the key
    and of all their values.  So one shuffle by key serves both questions, and
    it moves no values but those that the caller goes on to read.
    """
    # A hash passes over nulls, so it is told where they are.
    content_hash = F.xxhash64(*[x for c in content for x in (F.col(c), F.col(c).isNull())])
    # Rows without a key have only their content in common.
    hashed = rows.withColumn("_content", content_hash).withColumn("_key", F.when(F.col(key).isNull(), F.col("_content")).otherwise(F.xxhash64(key)))
    first = lambda *by: F.min("landed_at").over(Window.partitionBy(*by)) < F.col("landed_at")
    told = hashed.withColumn("known", F.col(key).isNotNull() & first("_key")).withColumn("repeated", first("_key", "_content"))
    return told.select(*rows.columns, "repeated", "known")


def drop_resent_copies(df: DataFrame, content: Sequence[str]) -> DataFrame:
    """One row per group of rows equal in ``content`` (null equals null): the first arrival."""
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_KEY])).alias("_first")
    kept = df.groupBy(*content).agg(first)
    return kept.select(*content, *[F.col(f"_first.{c}").alias(c) for c in ARRIVAL_KEY])
