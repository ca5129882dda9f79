"""Publishing harmonized rows unchanged into analytics dimensions and facts.

Publishing drops the load columns and any change metadata, then holds rows
to the analytics layout.  There is no deduplication or upsert: a re-sent id
stays a second row, exactly as it arrived.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.projection import exclude_columns
from wardflow.schemas import ENTITIES
from wardflow.sources.tables import conform_to_schema

# Columns a change feed adds to each row; never stored in analytics tables.
CHANGE_METADATA = ("action", "is_update", "row_id")

# Hidden lineage column kept in analytics files (not in the declared layout),
# so published rows can be reconciled with the file they came from.
LINEAGE = "_src_file"


def publish(entity: str, harmonized: DataFrame, strict: bool = False, lineage: bool = False,
            enforce_widths: bool = True) -> DataFrame:
    """Rows of the entity's analytics table, in the declared column order.

    With ``lineage`` the source file name follows as ``_src_file``; readers
    that apply the declared layout never see it.  ``enforce_widths=False``
    skips the width rule for rows the cleaning rule has just produced in the
    same plan, which already satisfy the (identical) harmonized widths.
    """
    spec = ENTITIES[entity]
    rows = exclude_columns(harmonized, CHANGE_METADATA)
    if lineage:
        rows = rows.withColumn(LINEAGE, F.col("src_file"))
    layout = spec.typed if enforce_widths else [replace(c, width=None) for c in spec.typed]
    return conform_to_schema(rows, layout, strict=strict, table=spec.analytics_table,
                             keep=(LINEAGE,) if lineage else ())


def load_dim_patients(harmonized: DataFrame) -> DataFrame:
    return publish("patients", harmonized)


def load_dim_doctors(harmonized: DataFrame) -> DataFrame:
    return publish("doctors", harmonized)


def load_fact_appointments(harmonized: DataFrame) -> DataFrame:
    return publish("appointments", harmonized)


def load_fact_treatments(harmonized: DataFrame) -> DataFrame:
    return publish("treatments", harmonized)


def load_fact_billing(harmonized: DataFrame) -> DataFrame:
    return publish("billing", harmonized)
