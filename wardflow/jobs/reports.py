"""Dashboard reports over the analytics layer of a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs.inputs import analytics
from wardflow.plans import reports as plans
from wardflow.jobs.reference_sql import WITH_ANALYTICS


def _view(report: DataFrame, name: str) -> DataFrame:
    report.createOrReplaceTempView(name)
    return report


def doctor_count_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors per cleaned specialization, registered as a view of the same name."""
    report = plans.doctor_count_by_specialization(analytics(spark, data_dir, "doctors"))
    return _view(report, "doctor_count_by_specialization")


def patient_treatment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment detail rows of the dashboard table, registered as a view of the same name."""
    report = plans.patient_treatment_details(
        *[analytics(spark, data_dir, e) for e in ("treatments", "appointments", "billing", "patients")])
    return _view(report, "patient_treatment_details")


def avg_treatment_cost_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average billed cost per treatment type, dearest first, registered as a view."""
    report = plans.avg_treatment_cost_by_type(analytics(spark, data_dir, "treatments"), analytics(spark, data_dir, "billing"))
    return _view(report, "avg_treatment_cost_by_type")


def treatment_search(
    spark: SparkSession, data_dir: str, term: str | None = plans.SEARCH_DEFAULT_TERM, newest_first: bool = True
) -> DataFrame:
    """The detail rows whose patient name matches ``term``, by appointment date."""
    return plans.treatment_search(patient_treatment_details(spark, data_dir), term, newest_first)


def treatment_bill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treatment with each of its bills."""
    return plans.treatment_bill_pairs(analytics(spark, data_dir, "treatments"), analytics(spark, data_dir, "billing"))


def patients_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patients ordered by id as text, ties by the remaining columns."""
    dim = analytics(spark, data_dir, "patients")
    shown = ["patient_id", "first_name", "last_name", "gender", "date_of_birth", "email"]
    rest = [c for c in dim.columns if c not in shown]
    ordered = dim.orderBy(*[F.asc_nulls_last(c) for c in shown + rest])
    return ordered.select(*shown)


DOCTOR_COUNT_BY_SPECIALIZATION_SQL = WITH_ANALYTICS + """
SELECT specialization, count(specialization) AS doctor_count
FROM dim_doctors GROUP BY specialization
"""

PATIENT_TREATMENT_DETAILS_SQL = WITH_ANALYTICS + """
SELECT p.first_name || ' ' || p.last_name AS patient_name, a.appointment_date,
       t.treatment_type, t.description AS treatment_description, b.amount AS treatment_cost
FROM fact_treatments t
JOIN fact_appointments a ON a.appointment_id = t.appointment_id
JOIN fact_billing b ON b.treatment_id = t.treatment_id
JOIN dim_patients p ON p.patient_id = b.patient_id
"""

AVG_TREATMENT_COST_BY_TYPE_SQL = WITH_ANALYTICS + """
SELECT treatment_type,
       CAST(CASE WHEN n = 0 THEN NULL ELSE ((2 * cents + n) // (2 * n)) / 100.0 END AS DECIMAL(10,2))
           AS avg_treatment_cost
FROM (SELECT t.treatment_type, sum(CAST(b.amount * 100 AS HUGEINT)) AS cents, count(b.amount) AS n
      FROM fact_treatments t JOIN fact_billing b ON b.treatment_id = t.treatment_id
      GROUP BY t.treatment_type)
"""

TREATMENT_SEARCH_SQL = "SELECT * FROM (" + PATIENT_TREATMENT_DETAILS_SQL.replace(
    "a.appointment_date,", "CAST(a.appointment_date AS TIMESTAMP) AS appointment_date,"
) + ") WHERE regexp_matches(patient_name, '(?i)an')"

TREATMENT_BILL_PAIRS_SQL = WITH_ANALYTICS + """
SELECT t.treatment_id, t.treatment_type, t.treatment_date, b.bill_id, b.amount, b.payment_status
FROM fact_treatments t JOIN fact_billing b ON b.treatment_id = t.treatment_id
"""

PATIENTS_BY_ID_SQL = WITH_ANALYTICS + """
SELECT patient_id, first_name, last_name, gender, date_of_birth, email FROM dim_patients
"""
