"""Repairing quarantined rows whose values are only written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.harmonize import harmonize
from wardflow.operators.quality import tag_failures
from wardflow.schemas import ENTITIES
from wardflow.sources.tables import insert_select

ROW = ("src_file", "src_line", "landed_at")


def rewritten_date(column: str) -> Column:
    """``year-month-day`` and ``day.month.year`` text as ``day/month/year``; other text as it is."""
    dashed = F.regexp_replace(column, r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", "$3/$2/$1")
    return F.regexp_replace(dashed, r"\A([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4})\z", "$1/$2/$3")


def repair_dates(spark: SparkSession, quarantine: DataFrame, entity: str, column: str, table: str) -> DataFrame:
    """Cleans quarantined raw rows whose date column can be read after all and appends them to the entity's harmonized table.

    Returns the rows that stay in quarantine.  Rows are known by file, line and
    arrival, so repeating a repair adds nothing.
    """
    tagged = tag_failures(quarantine.withColumn(column, rewritten_date(column)), entity)
    repaired = tagged.where(F.col("_fail").isNull()).select(*quarantine.columns)
    insert_select(harmonize(entity, repaired), table, ENTITIES[entity].typed, once_by=ROW)
    stays = tagged.where(F.col("_fail").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in ROW]).distinct()
    same = F.lit(True)
    for c in ROW:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return quarantine.join(stays, same, "left_semi")
