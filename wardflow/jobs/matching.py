"""Entity-resolution jobs over the cleaned patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs.inputs import harmonized
from wardflow.jobs.reference_sql import WITH_ANALYTICS
from wardflow.operators.matching import clusters, near_duplicates
from wardflow.plans.analytics import current_patients
from wardflow.session import shared_dir

MAX_NAME_DISTANCE = 2
MIN_PHONE_DIGITS = 7


def near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of patient ids with the same birth date and names within two edits (current versions)."""
    people = current_patients(harmonized(spark, data_dir, "patients")).select(
        "patient_id", "date_of_birth",
        F.lower(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))).alias("name"))
    return near_duplicates(people, "patient_id", "date_of_birth", "name", MAX_NAME_DISTANCE)


def contact_keys(cleaned_patients: DataFrame) -> DataFrame:
    """(patient_id, key) for every non-empty trimmed e-mail and every phone with at least seven digits."""
    email = F.trim("email")
    by_email = cleaned_patients.where(email != "").select("patient_id", F.concat(F.lit("e:"), email).alias("key"))
    by_phone = cleaned_patients.where(F.length("contact_number") >= MIN_PHONE_DIGITS).select(
        "patient_id", F.concat(F.lit("p:"), F.col("contact_number")).alias("key"))
    return by_email.unionByName(by_phone)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids grouped through chains of shared e-mails or phone numbers."""
    shared_dir(spark)
    cleaned = harmonized(spark, data_dir, "patients")
    return clusters(contact_keys(cleaned), cleaned, "patient_id", "key")


PATIENT_IDENTITY_CLUSTERS_SQL = WITH_ANALYTICS.replace("WITH ", "WITH RECURSIVE ", 1).rstrip() + """
, keys AS (SELECT DISTINCT patient_id, k FROM (
             SELECT patient_id, 'e:' || trim(email) AS k FROM h_patients WHERE trim(email) <> ''
             UNION ALL
             SELECT patient_id, 'p:' || contact_number FROM h_patients WHERE length(contact_number) >= 7)
           WHERE patient_id IS NOT NULL),
links AS (SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM keys a JOIN keys b ON a.k = b.k),
ids AS (SELECT DISTINCT patient_id FROM h_patients WHERE patient_id IS NOT NULL),
reach(id, other) AS (SELECT patient_id, patient_id FROM ids
                     UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT id AS patient_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY id
"""
