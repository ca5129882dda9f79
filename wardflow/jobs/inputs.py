"""Layer views over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.harmonize import harmonize
from wardflow.operators.publish import publish
from wardflow.schemas import ENTITIES


def raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The raw table of an entity: text columns and load columns."""
    if entity not in ENTITIES:
        raise ValueError(f"unknown entity {entity!r}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{entity}.parquet")


def harmonized(spark: SparkSession, data_dir: str, entity: str, strict: bool = False) -> DataFrame:
    """The entity cleaned by its harmonize rule, load columns kept."""
    return harmonize(entity, raw(spark, data_dir, entity), strict)


def analytics(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The entity's analytics table: cleaned rows without load columns."""
    return publish(entity, harmonized(spark, data_dir, entity), enforce_widths=False)
