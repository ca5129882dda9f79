"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import forget, saved


def components(spark: SparkSession, edges: DataFrame, folder: str, name: str = "component") -> DataFrame:
    """Columns node and component (its smallest node) for every node of `edges`, which has columns a and b.

    Each round first points a node's larger neighbours to its smallest one,
    then its smaller neighbours.  Edges never grow in number, and the rounds
    grow with the logarithm of the graph's width.  Every round is written, so
    a lost executor costs one round at most, and a node with very many edges
    is split between tasks.
    """
    edges = saved(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, f"{name}-0")
    before, step = None, 0
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before, step = seen, step + 1
        both = edges.union(edges.select("b", "a"))
        least = saved(spark, both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("u")).alias("m")), folder, f"{name}-{step}-least")
        larger = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = saved(spark, larger, folder, f"{name}-{step}-larger")
        least = saved(spark, larger.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")), folder, f"{name}-{step}-smallest")
        joined = larger.join(least, F.col("a") == F.col("u"))
        edges = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("u", "m")).distinct()
        edges = saved(spark, edges, folder, f"{name}-{step}")
        forget(spark, folder, f"{name}-{step - 1}", *(f"{name}-{step}-{x}" for x in ("least", "larger", "smallest")))
