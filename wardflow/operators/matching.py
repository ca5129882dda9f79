"""Entity resolution: near-duplicate names and identity clusters over shared contact keys.

Near duplicates are found exactly without comparing every pair in a block.
A name cut into ``k + 1`` pieces keeps one of them whole through ``k`` edits,
so different names of a block are joined on a piece that both hold at about
the same place, and only these candidates are checked with Spark's
``levenshtein``.  Very short names, whose pieces would say little, are joined
on what is left of them after deleting up to ``k`` characters.  Both are built
with array functions inside the JVM.

Clusters are the connected components of the graph linking ids to the keys
they carry.  A key that only one id carries links nothing and is left out
first; each other key links its ids to the least of them.  These links are
then contracted in rounds whose number grows with the logarithm of the longest
chain, and only linked ids take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.graph import components
from wardflow.llm.tables import saved
from wardflow.session import work_dir


def _drop_one(s: Column) -> Column:
    """All strings obtained from ``s`` by deleting one character."""
    n = F.length(s)
    drops = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))
    return F.when(n > 0, drops).otherwise(F.array().cast("array<string>"))


def deletion_variants(s: Column, k: int = 2) -> Column:
    """``s`` and every string obtained from it by deleting at most ``k`` characters."""
    level = F.array(s)
    out = level
    for _ in range(k):
        level = F.array_distinct(F.flatten(F.transform(level, _drop_one)))
        out = F.concat(out, level)
    return F.array_distinct(out)


def _marks(name: Column, k: int) -> tuple[Column, Column]:
    """Marks that a name holds, and marks under which it meets the names within ``k`` edits that aren't longer.

    A mark is a piece's text with its number and the length of the name it is
    from.  Some piece that stays whole has exactly as many edits before it as
    there are pieces before it, which bounds how far it can have moved.
    """
    n, short = F.length(name), 2 * (k + 1)

    def mark(less: int, i: int, shift: int) -> Column:
        length = n - less
        begin, end = (F.floor(length * j / (k + 1)).cast("int") for j in (i, i + 1))
        text = F.substr(name, begin + shift + 1, end - begin)
        fits = (length > short) & (begin + shift >= 0) & (end + shift <= n)
        return F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("piece"), text.alias("text")))

    bare = F.transform(deletion_variants(name, k), lambda v: F.struct(F.lit(0).alias("length"), F.lit(0).alias("piece"), v.alias("text")))
    held = [mark(0, i, 0) for i in range(k + 1)]
    sought = [mark(less, i, shift) for less in range(k + 1) for i in range(k + 1)
              for shift in range(max(-i, less - k + i), min(i, less + k - i) + 1)]
    with_bare = lambda marks: F.concat(F.array_compact(F.array(*marks)), F.when(n <= short + k, bare).otherwise(F.array().cast(
        "array<struct<length:int,piece:int,text:string>>")))
    return with_bare(held), with_bare(sought)


def near_duplicates(people: DataFrame, id_col: str, block: str, name: str, max_distance: int = 2) -> DataFrame:
    """Pairs of distinct ids (a < b) in the same block whose names are within ``max_distance`` edits."""
    rows = people.where(F.col(id_col).isNotNull() & F.col(block).isNotNull() & F.col(name).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(block).alias("_block"), F.col(name).alias("_name")).distinct()
    names = rows.groupBy("_block", "_name").agg(F.count(F.lit(1)).alias("_ids"))
    held, sought = _marks(F.col("_name"), max_distance)
    a = names.select("_block", F.col("_name").alias("_na"), F.explode(held).alias("_mark"))
    b = names.select("_block", F.col("_name").alias("_nb"), F.explode(sought).alias("_mark"))
    shorter = (F.length("_na") < F.length("_nb")) | ((F.length("_na") == F.length("_nb")) & (F.col("_na") < F.col("_nb")))
    # Marks are many times more than the names Spark bases its estimate on, so they must not be broadcast.
    alike = a.join(b.hint("merge"), ["_block", "_mark"]).where(shorter).select(
        "_block", "_na", "_nb", F.levenshtein("_na", "_nb", max_distance).alias("distance")).where("distance >= 0").distinct()
    equal = names.where("_ids > 1").select("_block", F.col("_name").alias("_na"), F.col("_name").alias("_nb"), F.lit(0).alias("distance"))
    left = rows.select("_block", F.col("_name").alias("_na"), F.col("_id").alias("_a"))
    right = rows.select("_block", F.col("_name").alias("_nb"), F.col("_id").alias("_b"))
    pairs = alike.union(equal).join(left, ["_block", "_na"]).join(right, ["_block", "_nb"]).where("_a <> _b")
    return pairs.groupBy(F.least("_a", "_b").alias(f"{id_col}_a"), F.greatest("_a", "_b").alias(f"{id_col}_b")).agg(
        F.min("distance").cast("int").alias("distance"))


def connected_components(edges: DataFrame, nodes: DataFrame, node: str, key: str) -> DataFrame:
    """Label of every node: the least node id of its component through shared keys.

    ``edges`` holds (node, key) pairs; ``nodes`` every node, linked or not.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "clusters")
    links = edges.where(F.col(node).isNotNull() & F.col(key).isNotNull()).select(F.col(node).alias("a"), F.col(key).alias("_key"))
    shared = links.groupBy("_key").agg(F.min("a").alias("b"), F.max("a").alias("_last")).where("b < _last").select("_key", "b")
    linked = components(spark, links.join(shared, "_key").select("a", "b"), folder)
    ids = nodes.where(F.col(node).isNotNull()).select(node).distinct()
    labels = ids.join(linked.withColumnRenamed("node", node), node, "left")
    return saved(spark, labels.select(node, F.coalesce("component", node).alias("label")), folder, "labels")


def clusters(edges: DataFrame, nodes: DataFrame, node: str, key: str) -> DataFrame:
    """Every node with its cluster id (least node id of its component) and the cluster's size."""
    labels = connected_components(edges, nodes, node, key)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label", "inner").select(node, F.col("label").alias("cluster_id"), "cluster_size")
