"""Data-quality, deduplication and version-tracking jobs over a folder of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs.inputs import harmonized, raw
from wardflow.jobs.reference_sql import RULES_SQL, WITH_ANALYTICS
from wardflow.operators import quality, versions
from wardflow.operators.aggregates import value_counts
from wardflow.operators.harmonize import harmonize
from wardflow.operators.repair import repair_dates
from wardflow.plans.analytics import DOCTOR_ATTRIBUTES, PATIENT_ATTRIBUTES
from wardflow.plans.layers import for_each_entity
from wardflow.schemas import APPOINTMENTS, BILLING, ENTITIES, LOAD_COLUMNS, REFERENCES
from wardflow.session import work_dir


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: raw(spark, data_dir, name) for name in ENTITIES}


def schema_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than the declared width, and nulls, per raw table and text column."""
    return quality.schema_conformance(_raw_tables(spark, data_dir))


def unparseable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that the date, time and amount rules turn into null, per column."""
    return quality.unparseable_values(_raw_tables(spark, data_dir))


def duplicate_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by more than one raw row, and how many distinct contents they carry."""
    return quality.duplicate_ids(_raw_tables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References from facts to ids that no row of the referred table holds."""
    return quality.orphan_references(_raw_tables(spark, data_dir), REFERENCES)


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings that fall into the catch-all gender O or payment method Unknown."""
    return quality.unmapped_categories(raw(spark, data_dir, "patients"), raw(spark, data_dir, "billing"))


def contact_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How phone numbers are written, by shape, with the digits left after cleaning."""
    return quality.contact_format_profile({
        "patients.contact_number": (raw(spark, data_dir, "patients"), "contact_number"),
        "doctors.phone_number": (raw(spark, data_dir, "doctors"), "phone_number"),
    })


def distinct_spellings(spark: SparkSession, data_dir: str, table: str = "billing",
                       column: str = "payment_method") -> DataFrame:
    """Every spelling of a raw category column with its row count."""
    return value_counts(raw(spark, data_dir, table), column)


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits each raw entity into rows that load cleanly and a quarantine of failing rows.

    Each table is read, cleaned and written once, partitioned by whether a row
    passed: ``checked/<entity>/passed=true`` holds the cleaned rows that go on
    to the harmonized layer, ``passed=false`` the quarantine with the first
    failing column.  The rows of both parts are counted per entity into
    ``quarantine_counts``.  Returns the quarantine of all entities.
    """
    root = work_dir(spark, "validate")

    checked = {}

    def check(entity: str) -> None:
        rows = quality.checked_rows(raw(spark, data_dir, entity), entity)
        rows.write.partitionBy("passed").parquet(f"{root}/checked/{entity}")
        checked[entity] = spark.read.schema(rows.schema).parquet(f"{root}/checked/{entity}")

    for_each_entity(check, tuple(ENTITIES))
    counts = [checked[entity].agg(F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("quarantined"))
              .select(F.lit(entity).alias("entity"), "passed", "quarantined") for entity in ENTITIES]
    reduce(DataFrame.unionByName, counts).write.parquet(f"{root}/quarantine_counts")
    failing = [checked[entity].where(~F.col("passed")).select(
        F.lit(entity).alias("entity"), "src_file", "src_line", "column_name", "raw_value") for entity in ENTITIES]
    return reduce(DataFrame.unionByName, failing)


def repair_quarantined_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose date is only written differently, repaired and appended to the cleaned bills.

    Bills that load cleanly form the harmonized table, the others a quarantine
    in their raw form.  Repaired ones leave it; what still fails is written to
    ``quarantine_left``.  Returns the harmonized table, with a mark on repaired rows.
    """
    root, bills = work_dir(spark, "repair"), quality.tag_failures(raw(spark, data_dir, "billing"), "billing")
    columns = [*BILLING.columns, *LOAD_COLUMNS]
    table = f"{root}/harmonized/billing"
    harmonize("billing", bills.where("_fail IS NULL").select(*columns)).write.parquet(table)
    bills.where("_fail IS NOT NULL").select(*columns).write.parquet(f"{root}/quarantine")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    repair_dates(spark, quarantine, "billing", "bill_date", table).write.parquet(f"{root}/quarantine_left")
    failed = quarantine.select(F.col("src_file").alias("_file"), F.col("src_line").alias("_line")).distinct()
    rows = spark.read.parquet(table)
    marked = rows.join(failed, rows["src_file"].eqNullSafe(failed["_file"]) & rows["src_line"].eqNullSafe(failed["_line"]), "left")
    return marked.select(*[c.name for c in BILLING.typed], "src_file", "src_line", F.col("_line").isNotNull().alias("repaired"))


def resend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-sent file, how many of its rows repeat earlier rows exactly, change them or are new."""
    parts = []
    for entity in (*ENTITIES, "payment_history"):
        rows = spark.read.parquet(f"{data_dir.rstrip('/')}/{entity}.parquet")
        content = [c for c in rows.columns if c not in LOAD_COLUMNS]
        # Other rows are compared too, but need no file name for it.
        again = F.substring_index("src_file", "/", -1).startswith("resend_")
        told = versions.repeats_of_earlier(rows.withColumn("src_file", F.when(again, F.col("src_file"))), content, content[0])
        resent = told.where(F.col("src_file").isNotNull())
        changed = F.col("known") & ~F.col("repeated")
        parts.append(resent.groupBy(F.lit(entity).alias("entity"), "src_file").agg(
            F.count("*").alias("rows"), F.count_if("repeated").alias("repeated"), F.count_if(changed).alias("changed"),
            F.count_if(~F.col("repeated") & ~F.col("known")).alias("new_rows")))
    return reduce(DataFrame.unionByName, parts)


def dedup_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments without re-sent copies: the first arrival of each distinct content, written out."""
    path = f"{work_dir(spark, 'dedup')}/appointments"
    deduped = versions.drop_resent_copies(raw(spark, data_dir, "appointments"), APPOINTMENTS.columns)
    deduped.drop("landed_at").write.parquet(path)
    return spark.read.parquet(path)


def merge_dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state patients: one row per id, the latest arrival winning, written out."""
    path = f"{work_dir(spark, 'merge')}/dim_patients_current"
    state = versions.current_state(harmonized(spark, data_dir, "patients"), "patient_id", PATIENT_ATTRIBUTES)
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dim_doctors_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of each doctor's cleaned attributes, written out."""
    path = f"{work_dir(spark, 'history')}/dim_doctors_history"
    hist = versions.attribute_history(harmonized(spark, data_dir, "doctors"), "doctor_id", DOCTOR_ATTRIBUTES)
    hist.write.parquet(path)
    return spark.read.parquet(path)


def _unpivot_sql(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def _conformance_sql() -> str:
    parts = []
    for name, spec in ENTITIES.items():
        for col, width in spec.raw_widths().items():
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, {width} AS declared_width, "
                f"count(*) FILTER (WHERE length({col}) > {width}) AS too_long, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {name}"
            )
    return _unpivot_sql(parts)


def _unparseable_sql() -> str:
    checks = [("patients", "date_of_birth"), ("patients", "registration_date"),
              ("appointments", "appointment_date"), ("appointments", "appointment_time"),
              ("treatments", "treatment_date"), ("billing", "bill_date"), ("billing", "amount")]
    parts = []
    for table, col in checks:
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(r.{col}) AS present, "
            f"count(*) FILTER (WHERE r.{col} IS NOT NULL AND c.{col} IS NULL) AS failed "
            f"FROM (SELECT row_number() OVER () AS k, * FROM {table}) r "
            f"JOIN (SELECT row_number() OVER () AS k, * FROM ({_lenient_no_width(table)})) c ON c.k = r.k"
        )
    return _unpivot_sql(parts)


def _lenient_no_width(table: str) -> str:
    cols = [f"{RULES_SQL[table].get(c.name, '{c}').format(c=c.name)} AS {c.name}" for c in ENTITIES[table].typed]
    return f"SELECT {', '.join(cols)} FROM {table}"


SCHEMA_CONFORMANCE_REPORT_SQL = _conformance_sql()
UNPARSEABLE_VALUES_REPORT_SQL = _unparseable_sql()

DUPLICATE_IDS_REPORT_SQL = _unpivot_sql([
    f"SELECT '{name}' AS entity, {spec.id_column} AS id, count(*) AS row_count, "
    f"count(DISTINCT ({', '.join(spec.columns)})) AS versions, "
    f"min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at "
    f"FROM {name} WHERE {spec.id_column} IS NOT NULL GROUP BY {spec.id_column} HAVING count(*) >= 2"
    for name, spec in ENTITIES.items()
])

ORPHAN_REFERENCES_SQL = _unpivot_sql([
    f"SELECT '{src}.{col}' AS reference, count(*) FILTER (WHERE s.{col} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE s.{col} IS NOT NULL AND s.{col} NOT IN "
    f"(SELECT {dcol} FROM {dst} WHERE {dcol} IS NOT NULL)) AS orphan_rows, "
    f"count(DISTINCT s.{col}) FILTER (WHERE s.{col} IS NOT NULL AND s.{col} NOT IN "
    f"(SELECT {dcol} FROM {dst} WHERE {dcol} IS NOT NULL)) AS orphan_ids FROM {src} s"
    for src, col, dst, dcol in REFERENCES
])

UNMAPPED_CATEGORIES_SQL = """
SELECT 'patients.gender' AS column_name, gender AS raw_value, count(*) AS rows FROM patients
WHERE coalesce(lower(gender) NOT IN ('female', 'male'), true) GROUP BY gender
UNION ALL
SELECT 'billing.payment_method', payment_method, count(*) FROM billing
WHERE coalesce(lower(replace(payment_method, ' ', '')) NOT IN ('insurance', 'creditcard', 'cash'), true)
GROUP BY payment_method
"""

CONTACT_FORMAT_PROFILE_SQL = """
SELECT column_name, shape, count(*) AS rows,
       CAST(length(regexp_replace(shape, '[^0-9]', '', 'g')) AS INTEGER) AS cleaned_digits
FROM (SELECT 'patients.contact_number' AS column_name,
             regexp_replace(regexp_replace(contact_number, '[0-9]', '9', 'g'), '[[:alpha:]]', 'a', 'g') AS shape
      FROM patients
      UNION ALL
      SELECT 'doctors.phone_number',
             regexp_replace(regexp_replace(phone_number, '[0-9]', '9', 'g'), '[[:alpha:]]', 'a', 'g')
      FROM doctors)
GROUP BY 1, 2
"""

DISTINCT_SPELLINGS_SQL = "SELECT payment_method AS value, count(*) AS row_count FROM billing GROUP BY 1"

DEDUP_RESENT_ROWS_SQL = """
SELECT appointment_id, patient_id, doctor_id, appointment_date, appointment_time, reason_for_visit, status,
       src_file, src_line
FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id, patient_id, doctor_id, appointment_date,
                                   appointment_time, reason_for_visit, status
                                   ORDER BY landed_at, src_file, src_line) AS rn FROM appointments)
WHERE rn = 1
"""

MERGE_DIM_PATIENTS_SQL = WITH_ANALYTICS + """
SELECT patient_id, first_name, last_name, gender, date_of_birth, contact_number, address, registration_date,
       insurance_provider, insurance_number, email, landed_at AS updated_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landed_at DESC NULLS LAST,
                                   src_file DESC NULLS LAST, src_line DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY patient_id) AS versions
      FROM h_patients WHERE patient_id IS NOT NULL)
WHERE rn = 1
"""

DIM_DOCTORS_HISTORY_SQL = WITH_ANALYTICS.rstrip() + """
, ordered AS (SELECT *, lag((first_name, last_name, specialization, phone_number, years_experience,
                             hospital_branch, email)) OVER w AS prev,
                        (first_name, last_name, specialization, phone_number, years_experience,
                         hospital_branch, email) AS cur
              FROM h_doctors WHERE doctor_id IS NOT NULL
              WINDOW w AS (PARTITION BY doctor_id ORDER BY landed_at, src_file, src_line)),
starts AS (SELECT * FROM ordered WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT doctor_id, first_name, last_name, specialization, phone_number, years_experience, hospital_branch, email,
       landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY doctor_id ORDER BY landed_at, src_file, src_line) AS valid_to,
       lead(landed_at) OVER (PARTITION BY doctor_id ORDER BY landed_at, src_file, src_line) IS NULL AS is_current
FROM starts
"""


def _failing_sql(entity: str) -> list[tuple[str, str]]:
    """Columns of a raw table that can fail the typed load, each with the condition under which it does."""
    rules = RULES_SQL[entity]
    converted = {"patients": ("date_of_birth", "registration_date"),
                 "appointments": ("appointment_date", "appointment_time"),
                 "treatments": ("treatment_date",), "billing": ("bill_date", "amount")}.get(entity, ())
    tests = []
    for col in ENTITIES[entity].typed:
        cleaned = rules.get(col.name, "{c}").format(c=col.name)
        cond = []
        if col.name in converted:
            cond.append(f"({col.name} IS NOT NULL AND ({cleaned}) IS NULL)")
        if col.width is not None:
            cond.append(f"coalesce(length({cleaned}) > {col.width}, false)")
        if cond:
            tests.append((col.name, " OR ".join(cond)))
    return tests


def _quarantine_sql() -> str:
    parts = []
    for name in ENTITIES:
        tests = _failing_sql(name)
        name_case = "CASE " + " ".join(f"WHEN {t} THEN '{c}'" for c, t in tests) + " END"
        value_case = "CASE " + " ".join(f"WHEN {t} THEN CAST({c} AS VARCHAR)" for c, t in tests) + " END"
        parts.append(
            f"SELECT * FROM (SELECT '{name}' AS entity, src_file, src_line, {name_case} AS column_name, "
            f"{value_case} AS raw_value FROM {name}) WHERE column_name IS NOT NULL"
        )
    return _unpivot_sql(parts)


VALIDATE_AND_QUARANTINE_SQL = _quarantine_sql()


def _repair_sql() -> str:
    fails = " OR ".join(f"({t})" for _, t in _failing_sql("billing"))
    cleaned = ", ".join(f"{RULES_SQL['billing'].get(c.name, '{c}').format(c=c.name)} AS {c.name}" for c in BILLING.typed)
    return f"""
WITH rewritten AS (
  SELECT * REPLACE (regexp_replace(regexp_replace(bill_date, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', '\\3/\\2/\\1'),
                                   '^([0-9]{{1,2}})[.]([0-9]{{1,2}})[.]([0-9]{{4}})$', '\\1/\\2/\\3') AS bill_date)
  FROM billing WHERE {fails})
SELECT {cleaned}, src_file, src_line, false AS repaired FROM billing WHERE NOT ({fails})
UNION ALL
SELECT {cleaned}, src_file, src_line, true FROM rewritten WHERE NOT ({fails})
"""


REPAIR_QUARANTINED_BILLS_SQL = _repair_sql()


def _resend_sql() -> str:
    columns = {**{name: spec.columns for name, spec in ENTITIES.items()}, "payment_history": ["change_id", "bill_id", "payment_status", "changed_at"]}
    return _unpivot_sql([
        f"SELECT '{name}' AS entity, src_file, count(*) AS rows, count(*) FILTER (WHERE same_at < landed_at) AS repeated, "
        f"count(*) FILTER (WHERE same_at = landed_at AND id_at < landed_at) AS changed, "
        f"count(*) FILTER (WHERE same_at = landed_at AND coalesce(id_at = landed_at, true)) AS new_rows "
        f"FROM (SELECT *, min(landed_at) OVER (PARTITION BY {', '.join(cols)}) AS same_at, "
        f"CASE WHEN {cols[0]} IS NOT NULL THEN min(landed_at) OVER (PARTITION BY {cols[0]}) END AS id_at FROM {name}) "
        f"WHERE regexp_matches(src_file, '(^|/)resend_[^/]*$') GROUP BY src_file" for name, cols in columns.items()])


RESEND_IMPACT_SQL = _resend_sql()
