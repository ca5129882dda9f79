"""Cleaning (raw -> harmonized) and publishing (harmonized -> analytics) jobs.

Each job cleans the whole raw table of one entity in lenient mode, writes
the result as a Parquet table under a fresh folder of the shared directory,
and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs.inputs import raw
from wardflow.jobs.reference_sql import WITH_ANALYTICS, cleaned_select
from wardflow.operators.harmonize import harmonize
from wardflow.operators.publish import publish
from wardflow.plans.layers import Lakehouse
from wardflow.schemas import ENTITIES
from wardflow.session import work_dir


def harmonize_entity(spark: SparkSession, data_dir: str, entity: str, strict: bool = False) -> DataFrame:
    """Cleans one entity's raw table and writes its harmonized table."""
    home = Lakehouse(work_dir(spark, f"harmonize-{entity}"))
    path = home.path("harmonized", entity)
    harmonize(entity, raw(spark, data_dir, entity), strict).write.parquet(path)
    cols = [c.name for c in ENTITIES[entity].typed] + ["src_file", "src_line"]
    return spark.read.parquet(path).select(*cols)


def publish_entity(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Cleans and publishes one entity, writing its analytics table."""
    home = Lakehouse(work_dir(spark, f"publish-{entity}"))
    path = home.path("analytics", entity)
    publish(entity, harmonize(entity, raw(spark, data_dir, entity)), enforce_widths=False).write.parquet(path)
    return spark.read.parquet(path)


def harmonize_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw patients -> typed rows: gender code, dates, digits-only phone, lower-case e-mail."""
    return harmonize_entity(spark, data_dir, "patients")


def harmonize_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw doctors -> title-case specialization, digits-only phone, lower-case e-mail."""
    return harmonize_entity(spark, data_dir, "doctors")


def harmonize_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw appointments -> ISO date and HH:mm:ss time."""
    return harmonize_entity(spark, data_dir, "appointments")


def harmonize_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw treatments -> day/month/year treatment date."""
    return harmonize_entity(spark, data_dir, "treatments")


def harmonize_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw billing -> bill date, money amount, four payment methods."""
    return harmonize_entity(spark, data_dir, "billing")


def publish_dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patients published as dim_patients."""
    return publish_entity(spark, data_dir, "patients")


def publish_dim_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned doctors published as dim_doctors."""
    return publish_entity(spark, data_dir, "doctors")


def publish_fact_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned appointments published as fact_appointments."""
    return publish_entity(spark, data_dir, "appointments")


def publish_fact_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned treatments published as fact_treatments."""
    return publish_entity(spark, data_dir, "treatments")


def publish_fact_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned billing published as fact_billing."""
    return publish_entity(spark, data_dir, "billing")


def _harmonized_sql(entity: str) -> str:
    cols = ", ".join([c.name for c in ENTITIES[entity].typed] + ["src_file", "src_line"])
    return f"SELECT {cols} FROM ({cleaned_select(entity)})"


def _published_sql(entity: str) -> str:
    return WITH_ANALYTICS + f"SELECT * FROM {ENTITIES[entity].analytics_table}"


HARMONIZE_PATIENTS_SQL = _harmonized_sql("patients")
HARMONIZE_DOCTORS_SQL = _harmonized_sql("doctors")
HARMONIZE_APPOINTMENTS_SQL = _harmonized_sql("appointments")
HARMONIZE_TREATMENTS_SQL = _harmonized_sql("treatments")
HARMONIZE_BILLING_SQL = _harmonized_sql("billing")
PUBLISH_DIM_PATIENTS_SQL = _published_sql("patients")
PUBLISH_DIM_DOCTORS_SQL = _published_sql("doctors")
PUBLISH_FACT_APPOINTMENTS_SQL = _published_sql("appointments")
PUBLISH_FACT_TREATMENTS_SQL = _published_sql("treatments")
PUBLISH_FACT_BILLING_SQL = _published_sql("billing")
