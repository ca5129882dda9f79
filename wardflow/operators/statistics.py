"""Exact order statistics and bounded-error sketches, all distributed.

``exact_median_by`` never gathers a group's values into one array: it
counts each distinct value per group (partially aggregated before the
shuffle), computes cumulative counts, and reads the middle ranks off them.
The cumulative counts are a distributed prefix sum over range-partitioned
slices, whatever the size of a group.
The sketches use Spark's HyperLogLog++ and Greenwald-Khanna aggregates,
whose memory per group is fixed by the requested accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import shared_dir


def ranked_counts(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Distinct (keys, value) with their count ``_c`` and cumulative count ``_cum`` in value order within keys.

    A row counts ``weight`` times, or once.  The counts are range-partitioned
    on (keys, value) and checkpointed, so each partition is a fixed,
    contiguous slice of a group's sorted values; a running sum runs inside
    each slice and per-slice totals (one row per slice and group) supply the
    offsets, so no task holds more than one slice.  ``_n`` is the group's
    number of values.
    """
    keys = list(keys)
    spark = df.sparkSession
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.sum(F.col(weight) if weight else F.lit(1)).alias("_c"))
    shared_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(slices, *keys, value).withColumn("_slice", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_sc"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    pairs = [(k, f"_key{i}") for i, k in enumerate(keys)] + [("_slice", "_key_slice")]
    offsets = totals.select(
        *[F.col(k).alias(alias) for k, alias in pairs],
        F.coalesce(F.sum("_sc").over(before), F.lit(0)).alias("_offset"),
        F.sum("_sc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    cond = None
    for k, alias in pairs:
        test = ranged[k].eqNullSafe(offsets[alias])
        cond = test if cond is None else cond & test
    joined = ranged.join(offsets, cond, "inner").select(*keys, value, "_c", "_slice", "_offset", "_n")
    within = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("_cum", F.col("_offset") + F.sum("_c").over(within))


def exact_median_by(df: DataFrame, keys: Sequence[str], value: str, alias: str = "median",
                    weight: str | None = None) -> DataFrame:
    """Median of the non-null values per group: the middle value, or the mean of the two middle values.

    Returns ``keys``, the median (exact decimal when ``value`` is decimal) and
    ``n`` (the number of non-null values).  Groups without values are absent.
    """
    keys = list(keys)
    ranked = ranked_counts(df, keys, value, weight)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_c")

    def holds(rank):
        return (start < rank) & (rank <= F.col("_cum"))

    picked = ranked.where(holds(lo) | holds(hi)).groupBy(*keys).agg(
        F.max(F.when(holds(lo), F.col(value))).alias("_lo"),
        F.max(F.when(holds(hi), F.col(value))).alias("_hi"),
        F.max("_n").alias("n"),
    )
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(alias), "n")


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01, alias: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per non-null key (relative error ``rsd``)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(alias)
    )


def approx_quantiles_by(df: DataFrame, key: str, value: str, quantiles: Sequence[float],
                        names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per key with rank error at most ``n / accuracy``, and the exact count."""
    v = F.col(value).cast("double")
    est = F.percentile_approx(v, list(quantiles), accuracy).alias("_q")
    agg = df.groupBy(key).agg(F.count(value).alias("n_amounts"), est)
    return agg.select(key, "n_amounts", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_values(df: DataFrame, key: str, min_share: float, alias: str = "count") -> DataFrame:
    """Values of ``key`` holding at least ``min_share`` of all rows (nulls count in the total only).

    Exact counts from one aggregation; the total is a scalar subquery.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return counts.where(F.col(alias) >= total * F.lit(min_share))
