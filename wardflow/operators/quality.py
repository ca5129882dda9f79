"""Data-quality checks on raw feeds.

Each check is one pass of conditional counts per table (``count(when(...))``),
unpivoted into one row per column, so a table is scanned once however many
columns are checked.  Reference checks aggregate the referring column to
one row per value before the anti-join, so a hot value is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.cleaning import (
    GENDER_DEFAULT,
    PAYMENT_DEFAULT,
    digits_only,
    shape_of,
    standardize_gender,
    standardize_payment_method,
)
from wardflow.operators.harmonize import cleaned_values, conversion_columns
from wardflow.schemas import ENTITIES, LOAD_COLUMNS


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot(counts: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turns one row of ``<field>__<name>`` counts into one row per name."""
    stacked = [F.struct(F.lit(n).alias("column_name"),
                        *[F.col(f"{f}__{n}").alias(f) for f in fields]) for n in names]
    return counts.select(F.explode(F.array(*stacked)).alias("_r")).select("_r.*")


def schema_conformance(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and declared-width text column: values longer than the width, and nulls."""
    parts = []
    for name, df in raw_tables.items():
        widths = ENTITIES[name].raw_widths()
        aggs = []
        for col, width in widths.items():
            aggs.append(F.count(F.when(F.length(col) > width, 1)).alias(f"too_long__{col}"))
            aggs.append(F.count(F.when(F.col(col).isNull(), 1)).alias(f"null_count__{col}"))
        counts = df.agg(*aggs)
        rows = _unpivot(counts, list(widths), ["too_long", "null_count"])
        width_of = F.create_map(*[x for c, w in widths.items() for x in (F.lit(c), F.lit(w))])
        parts.append(rows.select(
            F.lit(name).alias("table_name"), "column_name",
            width_of[F.col("column_name")].cast("int").alias("declared_width"), "too_long", "null_count",
        ))
    return _union(parts)


def unparseable_values(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per column with a conversion rule: non-null raw values, and those the rule turns into null."""
    parts = []
    for name, df in raw_tables.items():
        conv = conversion_columns(name)
        if not conv:
            continue
        aggs = []
        for col, cleaned in conv:
            aggs.append(F.count(F.col(col)).alias(f"present__{col}"))
            aggs.append(F.count(F.when(F.col(col).isNotNull() & cleaned.isNull(), 1)).alias(f"failed__{col}"))
        rows = _unpivot(df.agg(*aggs), [c for c, _ in conv], ["present", "failed"])
        parts.append(rows.select(F.lit(name).alias("table_name"), "column_name", "present", "failed"))
    return _union(parts)


def tag_failures(raw: DataFrame, entity: str) -> DataFrame:
    """Raw rows with their lenient cleaned values (``_clean_<column>``) and first failing column (``_fail``).

    A row fails when a non-null value with a conversion rule (date, time,
    amount) cleans to null, or a cleaned value exceeds its declared width;
    ``_fail`` names the first such column in table order, null if none.
    Each value is cleaned once and reused by both tests.
    """
    spec = ENTITIES[entity]
    cleaned = cleaned_values(entity)
    converted = {c for c, _ in conversion_columns(entity)}
    staged = raw.withColumns({f"_clean_{c.name}": cleaned[c.name] for c in spec.typed})
    expr = None
    for col in spec.typed:
        value = F.col(f"_clean_{col.name}")
        fails = F.lit(False)
        if col.name in converted:
            fails = F.col(col.name).isNotNull() & value.isNull()
        if col.width is not None:
            fails = fails | (F.length(value) > col.width)
        expr = F.when(fails, F.lit(col.name)) if expr is None else expr.when(fails, F.lit(col.name))
    return staged.withColumn("_fail", expr)


def checked_rows(raw: DataFrame, entity: str) -> DataFrame:
    """Every raw row once, cleaned in the typed layout with load columns, and whether it ``passed``.

    A failing row has no cleaned values, but its first failing column
    (``column_name``) and that column's raw text (``raw_value``).
    """
    spec = ENTITIES[entity]
    tagged = tag_failures(raw, entity)
    passed = F.col("_fail").isNull()
    value_of = F.create_map(*[x for c in spec.columns for x in (F.lit(c), F.col(c).cast("string"))])
    return tagged.select(
        *[F.when(passed, F.col(f"_clean_{c.name}").cast(c.dtype)).alias(c.name) for c in spec.typed],
        *[c for c in LOAD_COLUMNS if c in tagged.columns],
        F.col("_fail").alias("column_name"), F.when(~passed, value_of[F.col("_fail")]).alias("raw_value"), passed.alias("passed"),
    )


def duplicate_ids(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more raw rows per entity, with how many distinct contents they carry."""
    parts = []
    for name, df in raw_tables.items():
        spec = ENTITIES[name]
        content = F.struct(*[F.col(c) for c in spec.columns])
        per_id = df.where(F.col(spec.id_column).isNotNull()).groupBy(spec.id_column).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(content).alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        ).where(F.col("row_count") >= 2)
        parts.append(per_id.select(F.lit(name).alias("entity"), F.col(spec.id_column).alias("id"),
                                   "row_count", "versions", "first_landed_at", "last_landed_at"))
    return _union(parts)


def orphan_references(raw_tables: dict[str, DataFrame],
                      references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Per reference: rows with a null id, rows whose id no target row holds, and distinct such ids."""
    parts = []
    for src, col, dst, dst_col in references:
        values = raw_tables[src].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        targets = raw_tables[dst].where(F.col(dst_col).isNotNull()).select(F.col(dst_col).alias("_v")).distinct()
        nulls = values.where(F.col("_v").isNull()).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("null_rows"))
        orphans = values.where(F.col("_v").isNotNull()).join(targets, "_v", "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_ids")
        )
        parts.append(orphans.select(
            F.lit(f"{src}.{col}").alias("reference"),
            nulls.scalar().cast("bigint").alias("null_rows"),
            F.col("orphan_rows").cast("bigint"), F.col("orphan_ids").cast("bigint"),
        ))
    return _union(parts)


def unmapped_categories(raw_patients: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """Raw spellings that fall into the catch-all gender O or payment method Unknown."""
    g = raw_patients.where(standardize_gender("gender") == GENDER_DEFAULT).groupBy(
        F.col("gender").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    m = raw_billing.where(standardize_payment_method("payment_method") == PAYMENT_DEFAULT).groupBy(
        F.col("payment_method").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return g.select(F.lit("patients.gender").alias("column_name"), "raw_value", "rows").unionByName(
        m.select(F.lit("billing.payment_method").alias("column_name"), "raw_value", "rows"))


def contact_format_profile(columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per writing shape of each phone column, with the digits left after cleaning."""
    parts = []
    for label, (df, col) in columns.items():
        shaped = df.groupBy(shape_of(col).alias("shape")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(shaped.select(
            F.lit(label).alias("column_name"), "shape", "rows",
            F.length(digits_only("shape")).cast("int").alias("cleaned_digits"),
        ))
    return _union(parts)


def without_load_columns(df: DataFrame) -> DataFrame:
    return df.drop(*LOAD_COLUMNS)
