"""Per-key sequences over dates: gaps between visits, episodes of care, rolling counts.

Every window over dates runs over *distinct* (key, date) rows, never over
raw rows, so the rows one task sorts for a key are bounded by the number of
calendar days in the data, however many rows a hot key holds.  Results are
joined back to the rows by (key, date).  ``lag_by_key`` gives the previous
row in any order without sorting a whole key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import shared_dir


def _key_dates(df: DataFrame, key: str, date: str) -> DataFrame:
    return df.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(key, date)


def previous_distinct_date(df: DataFrame, key: str, date: str) -> DataFrame:
    """(key, date, prev_date): the latest strictly earlier date of the same key."""
    days = _key_dates(df, key, date).distinct()
    w = Window.partitionBy(key).orderBy(date)
    return days.withColumn("prev_date", F.lag(date).over(w))


def visit_gaps(df: DataFrame, key: str, id_col: str, date: str) -> DataFrame:
    """Days since the key's previous visit date, for each distinct (id, key, date)."""
    triples = df.where(F.col(id_col).isNotNull() & F.col(key).isNotNull() & F.col(date).isNotNull()) \
        .select(id_col, key, date).distinct()
    prev = previous_distinct_date(triples, key, date)
    joined = triples.join(prev, [key, date], "inner")
    return joined.select(id_col, key, date, F.datediff(date, "prev_date").alias("days_since_previous"))


def episodes(df: DataFrame, key: str, date: str, gap_days: int, member: str) -> DataFrame:
    """Maximal runs of a key's dates in which each date is at most ``gap_days`` after the previous.

    Returns one row per episode: key, episode_start, episode_end, the number
    of rows in it and the number of distinct non-null ``member`` values.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(date).isNotNull())
    prev = previous_distinct_date(rows, key, date)
    starts = prev.withColumn("_new", F.col("prev_date").isNull() | (F.datediff(date, "prev_date") > gap_days))
    running = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    labelled = starts.withColumn("episode_start", F.max(F.when(F.col("_new"), F.col(date))).over(running))
    tagged = rows.join(labelled.select(key, date, "episode_start"), [key, date], "inner")
    return tagged.groupBy(key, "episode_start").agg(
        F.max(date).alias("episode_end"),
        F.count(F.lit(1)).alias("appointments"),
        F.count_distinct(member).alias("distinct_doctors"),
    )


def rolling_day_counts(df: DataFrame, key: str, date: str, days: int) -> DataFrame:
    """Rows per (key, date) and rows of the key over the ``days`` days ending on that date."""
    daily = df.where(F.col(key).isNotNull() & F.col(date).isNotNull()) \
        .groupBy(key, date).agg(F.count(F.lit(1)).alias("appointments_day"))
    w = Window.partitionBy(key).orderBy(F.unix_date(F.col(date))).rangeBetween(-(days - 1), 0)
    return daily.withColumn("appointments_7d", F.sum("appointments_day").over(w))


def lag_by_key(df: DataFrame, key: str, order: Sequence[Column], value: Column, alias: str,
               slices: int | None = None) -> DataFrame:
    """Adds ``alias``: ``value`` of the previous row of the same key in ``order`` (null for the first).

    Rows are range-partitioned on (key, order) and checkpointed, so each
    slice is a fixed, contiguous run of one or more keys' ordered rows.  The
    lag runs inside each slice; the first row of a key in a slice takes the
    last value of that key's preceding slice, found over one row per (key,
    slice).  A key with a third of all rows is therefore spread over many
    tasks instead of sorted by one.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order)
    local = (ranged.withColumn("_v", value)
             .withColumn(alias, F.lag("_v").over(in_slice))
             .withColumn("_pos", F.row_number().over(in_slice))
             .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(key, "_slice"))))
    tails = local.where(F.col("_pos") == F.col("_size")).select(key, "_slice", F.col("_v").alias("_tail"))
    carry = tails.select(
        F.col(key).alias("_ck"), F.col("_slice").alias("_cs"),
        F.lag("_tail").over(Window.partitionBy(key).orderBy("_slice")).alias("_carry"))
    joined = local.join(carry, local[key].eqNullSafe(carry["_ck"]) & (local["_slice"] == carry["_cs"]), "left")
    filled = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col(alias))
    return joined.withColumn(alias, filled).drop("_v", "_pos", "_size", "_slice", "_ck", "_cs", "_carry")
