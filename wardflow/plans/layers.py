"""Folder layout of one deployment: landing zone, three layers and checkpoints.

Each table is a Parquet folder at ``<root>/<layer>/<table>``.  Streaming
steps keep their progress in ``<root>/_checkpoints/<step>/<table>``; a batch
rebuild uses a different root so it never mixes with the incremental tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.harmonize import harmonize
from wardflow.operators.publish import LINEAGE, publish
from wardflow.schemas import ENTITIES
from wardflow.sources.tables import replace_table

LAYERS = ("raw", "harmonized", "analytics")


def for_each_entity(step: Callable[[str], None], entities: Sequence[str], parallel: bool = True) -> None:
    """Runs ``step`` for every entity, side by side in driver threads unless ``parallel`` is off.

    Spark schedules the jobs of concurrent threads together; a failure of
    any entity is raised once all have finished.
    """
    if not parallel or len(entities) < 2:
        for entity in entities:
            step(entity)
        return
    with ThreadPoolExecutor(max_workers=len(entities), thread_name_prefix="entity") as pool:
        futures = [pool.submit(step, entity) for entity in entities]
    for future in futures:
        future.result()


@dataclass(frozen=True)
class Lakehouse:
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def table_name(self, layer: str, entity: str) -> str:
        return ENTITIES[entity].analytics_table if layer == "analytics" else entity

    def path(self, layer: str, entity: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{self.table_name(layer, entity)}"

    def checkpoint(self, step: str, entity: str) -> str:
        return f"{self.root}/_checkpoints/{step}/{entity}"

    def read(self, spark: SparkSession, layer: str, entity: str) -> DataFrame:
        spec = ENTITIES[entity]
        schema = spec.raw_struct(True) if layer == "raw" else (
            spec.typed_struct(True) if layer == "harmonized" else spec.typed_struct(False)
        )
        return spark.read.schema(schema).parquet(self.path(layer, entity))


def full_rebuild(spark: SparkSession, raw_tables: dict[str, DataFrame], target: Lakehouse,
                 strict: bool = False) -> dict[str, str]:
    """Replaces every harmonized and analytics table from the whole raw layer.

    Each harmonized table is rewritten (overwrite, never append) from all raw
    rows, then each analytics table from the rewritten harmonized table, so a
    rerun leaves the same contents instead of doubling them.  ``target``
    should be a different root from the incremental tables, whose streams
    would otherwise read rewritten files as new rows.
    """
    written = {}

    def rebuild(entity: str) -> None:
        h_path = target.path("harmonized", entity)
        replace_table(harmonize(entity, raw_tables[entity], strict), h_path)
        a_path = target.path("analytics", entity)
        h = spark.read.parquet(h_path)
        replace_table(publish(entity, h, strict, lineage=True), a_path)
        written[entity] = a_path

    for_each_entity(rebuild, tuple(raw_tables))
    return written


def per_file_counts(df: DataFrame, file_col: str, alias: str) -> DataFrame:
    return df.groupBy(F.col(file_col).alias("src_file")).agg(F.count(F.lit(1)).alias(alias))


def reconcile_layers(spark: SparkSession, home: Lakehouse, entities=tuple(ENTITIES)) -> DataFrame:
    """Per entity and source file: rows in raw, harmonized and analytics, and whether all three agree.

    Counts are aggregated per file in each layer (one row per file and
    partition before the shuffle), then joined on the file name; hand-keyed
    rows form the null-file group.
    """
    parts = []
    for entity in entities:
        raw_n = per_file_counts(spark.read.parquet(home.path("raw", entity)), "src_file", "raw_rows")
        h_n = per_file_counts(spark.read.parquet(home.path("harmonized", entity)), "src_file", "harmonized_rows")
        a_n = per_file_counts(spark.read.parquet(home.path("analytics", entity)), LINEAGE, "published_rows")
        joined = raw_n.join(h_n, raw_n["src_file"].eqNullSafe(h_n["src_file"]), "full_outer").select(
            F.coalesce(raw_n["src_file"], h_n["src_file"]).alias("src_file"), "raw_rows", "harmonized_rows",
            (raw_n["src_file"].isNull() & h_n["src_file"].isNull()).alias("_null_file"))
        joined = joined.join(a_n, joined["src_file"].eqNullSafe(a_n["src_file"]), "full_outer").select(
            F.coalesce(joined["src_file"], a_n["src_file"]).alias("src_file"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("raw_rows", "harmonized_rows", "published_rows")])
        parts.append(joined.select(
            F.lit(entity).alias("entity"), "src_file", "raw_rows", "harmonized_rows", "published_rows",
            ((F.col("raw_rows") == F.col("harmonized_rows")) & (F.col("harmonized_rows") == F.col("published_rows")))
            .alias("ok"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_row_counts(spark: SparkSession, home: Lakehouse, entities=tuple(ENTITIES)) -> DataFrame:
    """Row count of every table in the raw, harmonized and analytics layers of a deployment."""
    parts = []
    for layer in LAYERS:
        for entity in entities:
            n = spark.read.parquet(home.path(layer, entity)).agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(n.select(F.lit(layer).alias("layer"), F.lit(home.table_name(layer, entity)).alias("table_name"),
                                  "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
