"""Operational analytics jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.jobs.inputs import analytics, harmonized, raw
from wardflow.jobs.reference_sql import WITH_ANALYTICS
from wardflow.operators import sequences, statistics, versions
from wardflow.plans import analytics as plans
from wardflow.plans import reports


def appointment_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments per hour of day and status, for clinic staffing."""
    return plans.appointment_hour_histogram(harmonized(spark, data_dir, "appointments"))


def age_band_visit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments per patient age band at the visit and reason for visit."""
    return plans.age_band_visit_mix(harmonized(spark, data_dir, "patients"), harmonized(spark, data_dir, "appointments"))


def heavy_hitter_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest doctors by raw appointment rows and their share of all rows."""
    return plans.heavy_hitter_doctors(raw(spark, data_dir, "appointments"))


def top_patients_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 patients with the largest total billed amount."""
    return plans.top_patients_by_spend(harmonized(spark, data_dir, "billing"))


def doctor_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors ranked within each month by completed appointments, top ten ranks."""
    return plans.doctor_monthly_rank(harmonized(spark, data_dir, "appointments"))


def specialization_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue per doctor specialization, following bills to the doctor."""
    return plans.specialization_revenue(
        harmonized(spark, data_dir, "doctors"), harmonized(spark, data_dir, "appointments"),
        harmonized(spark, data_dir, "treatments"), harmonized(spark, data_dir, "billing"),
    )


def monthly_operations_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month with appointment, treatment and billing volumes."""
    return plans.monthly_operations_kpis(
        harmonized(spark, data_dir, "appointments"), harmonized(spark, data_dir, "treatments"),
        harmonized(spark, data_dir, "billing"),
    )


def revenue_by_month_and_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amounts and bill counts per bill month and payment method."""
    return plans.revenue_by_month_and_method(analytics(spark, data_dir, "billing"))


def outstanding_balance_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of pending bills per patient."""
    return plans.outstanding_balance_by_patient(analytics(spark, data_dir, "billing"))


def doctor_branch_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor's moves between hospital branches, numbered, with the arrival time of the row that shows the move."""
    return plans.doctor_branch_moves(harmonized(spark, data_dir, "doctors"))


def unbilled_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatments that no bill mentions, with their patient and the average cost of their type."""
    return plans.unbilled_treatments(
        harmonized(spark, data_dir, "treatments"), harmonized(spark, data_dir, "appointments"),
        harmonized(spark, data_dir, "billing"),
        reports.avg_treatment_cost_by_type(analytics(spark, data_dir, "treatments"), analytics(spark, data_dir, "billing")),
    )


def appointments_with_doctor_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each appointment with the specialization and branch that its doctor had on the day of the visit."""
    history = versions.attribute_history(harmonized(spark, data_dir, "doctors"), "doctor_id", plans.DOCTOR_ATTRIBUTES, keep=("src_file", "src_line"))
    visits = harmonized(spark, data_dir, "appointments").select("appointment_id", "doctor_id", "appointment_date", "src_file", "src_line")
    history = history.select(F.col("doctor_id").alias("of"), "specialization", "hospital_branch", "valid_from", "src_file", "src_line")
    found = versions.version_on_day(visits, history, "doctor_id", "appointment_date", ("specialization", "hospital_branch"), "of")
    return found.select("appointment_id", "doctor_id", "appointment_date", "specialization", "hospital_branch",
                        F.col("valid_from").alias("doctor_valid_from"), "src_file", "src_line")


def doctor_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments and distinct patients per doctor and day."""
    return plans.doctor_daily_workload(analytics(spark, data_dir, "appointments"))


def no_show_rate_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of attended-or-missed appointments that were missed, per doctor."""
    return plans.no_show_rate_by_doctor(analytics(spark, data_dir, "appointments"))


def patient_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the same patient's previous visit date, per appointment."""
    return sequences.visit_gaps(harmonized(spark, data_dir, "appointments"), "patient_id", "appointment_id",
                                "appointment_date").select(
        "appointment_id", "patient_id", "appointment_date", "days_since_previous")


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of care per patient, split at gaps of more than 30 days."""
    return sequences.episodes(harmonized(spark, data_dir, "appointments"), "patient_id", "appointment_date", 30,
                              "doctor_id")


def rolling_7day_doctor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor and day: appointments that day and over the seven days ending that day."""
    return sequences.rolling_day_counts(harmonized(spark, data_dir, "appointments"), "doctor_id",
                                        "appointment_date", 7)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows landing more than 7 days after their event, per entity and event month."""
    return plans.late_arrivals({
        "appointments": (harmonized(spark, data_dir, "appointments"), "appointment_date"),
        "treatments": (harmonized(spark, data_dir, "treatments"), "treatment_date"),
        "billing": (harmonized(spark, data_dir, "billing"), "bill_date"),
    })


def bill_patient_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills charged to another patient than the appointment's."""
    return plans.bill_patient_mismatch(raw(spark, data_dir, "appointments"), raw(spark, data_dir, "treatments"),
                                       raw(spark, data_dir, "billing"))


def patient_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per patient: identity, visits, treatments and billing."""
    return plans.patient_360(
        harmonized(spark, data_dir, "patients"), harmonized(spark, data_dir, "appointments"),
        harmonized(spark, data_dir, "treatments"), harmonized(spark, data_dir, "billing"),
    )


def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per doctor: specialization, branch, workload, patients, no-show rate."""
    return plans.doctor_scorecard(harmonized(spark, data_dir, "doctors"), harmonized(spark, data_dir, "appointments"))


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of each registration-month cohort active in each of the next twelve months."""
    return plans.registration_cohort_retention(harmonized(spark, data_dir, "patients"),
                                               harmonized(spark, data_dir, "appointments"))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.treatment_bill_pairs(analytics(spark, data_dir, "treatments"), analytics(spark, data_dir, "billing"))


def billed_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills far (more than 5 MAD) from the median amount of their treatment type."""
    return plans.billed_amount_outliers(_pairs(spark, data_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed amount per treatment type."""
    return statistics.approx_quantiles_by(_pairs(spark, data_dir), "treatment_type", "amount",
                                          [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_distinct_patients_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per doctor (HyperLogLog++, 1 % relative error)."""
    return statistics.approx_distinct_by(harmonized(spark, data_dir, "appointments"), "doctor_id", "patient_id",
                                         alias="est_patients")


def approx_heavy_hitter_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients holding at least 0.01 % of all appointment rows, with their counts."""
    return statistics.frequent_values(raw(spark, data_dir, "appointments"), "patient_id", 0.0001,
                                      alias="est_appointments")


# Newest cleaned version per id: latest landed_at, then src_file, then src_line.
_CURRENT = """
{name} AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}
    ORDER BY landed_at DESC NULLS LAST, src_file DESC NULLS LAST, src_line DESC NULLS LAST) AS rn
    FROM h_{table} WHERE {key} IS NOT NULL) WHERE rn = 1)"""
WITH_CURRENT = WITH_ANALYTICS.rstrip() + "," + _CURRENT.format(name="cur_patients", key="patient_id",
                                                               table="patients") \
    + "," + _CURRENT.format(name="cur_doctors", key="doctor_id", table="doctors") + "\n"

APPOINTMENT_HOUR_HISTOGRAM_SQL = WITH_ANALYTICS + """
SELECT CAST(substring(appointment_time, 1, 2) AS INTEGER) AS hour, status, count(*) AS appointments
FROM h_appointments GROUP BY 1, 2
"""

AGE_BAND_VISIT_MIX_SQL = WITH_CURRENT + """
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 39 THEN '18-39'
            WHEN age <= 64 THEN '40-64' ELSE '65+' END AS age_band,
       reason_for_visit, count(*) AS appointments
FROM (SELECT a.reason_for_visit,
             date_part('year', a.appointment_date) - date_part('year', p.date_of_birth)
             - CASE WHEN strftime(a.appointment_date, '%m%d') < strftime(p.date_of_birth, '%m%d') THEN 1 ELSE 0 END
             AS age
      FROM h_appointments a LEFT JOIN cur_patients p ON p.patient_id = a.patient_id)
GROUP BY 1, 2
"""

HEAVY_HITTER_DOCTORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, doctor_id) AS INTEGER) AS rank, doctor_id, n AS appointments,
       n / (SELECT count(*) FROM appointments) AS share
FROM (SELECT doctor_id, count(*) AS n FROM appointments WHERE doctor_id IS NOT NULL GROUP BY 1)
ORDER BY n DESC, doctor_id LIMIT 20
"""

TOP_PATIENTS_BY_SPEND_SQL = WITH_ANALYTICS + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, patient_id) AS INTEGER) AS rank, patient_id,
       CAST(total AS DECIMAL(20,2)) AS total_billed, bills
FROM (SELECT patient_id, sum(amount) AS total, count(*) AS bills FROM h_billing
      WHERE patient_id IS NOT NULL GROUP BY 1 HAVING sum(amount) IS NOT NULL)
ORDER BY total DESC, patient_id LIMIT 100
"""

DOCTOR_MONTHLY_RANK_SQL = WITH_ANALYTICS + """
SELECT * FROM (SELECT month, doctor_id, completed,
                      CAST(dense_rank() OVER (PARTITION BY month ORDER BY completed DESC) AS INTEGER) AS rank
               FROM (SELECT make_date(year(appointment_date), month(appointment_date), 1) AS month, doctor_id, count(*) AS completed
                     FROM h_appointments
                     WHERE lower(trim(status)) = 'completed' AND doctor_id IS NOT NULL
                       AND appointment_date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

SPECIALIZATION_REVENUE_SQL = WITH_CURRENT + """
SELECT coalesce(d.specialization, 'unknown') AS specialization, count(*) AS bills,
       CAST(sum(b.amount) AS DECIMAL(20,2)) AS billed_amount
FROM h_billing b JOIN h_treatments t ON t.treatment_id = b.treatment_id
JOIN h_appointments a ON a.appointment_id = t.appointment_id
LEFT JOIN cur_doctors d ON d.doctor_id = a.doctor_id
GROUP BY 1
"""

MONTHLY_OPERATIONS_KPIS_SQL = WITH_ANALYTICS + """
SELECT month, CAST(sum(appointments) AS BIGINT) AS appointments, CAST(sum(completed) AS BIGINT) AS completed,
       CAST(sum(treatments) AS BIGINT) AS treatments, CAST(sum(bills) AS BIGINT) AS bills,
       CAST(sum(billed_amount) AS DECIMAL(20,2)) AS billed_amount
FROM (
  SELECT make_date(year(appointment_date), month(appointment_date), 1) AS month, 1 AS appointments,
         CASE WHEN lower(trim(status)) = 'completed' THEN 1 ELSE 0 END AS completed,
         0 AS treatments, 0 AS bills, NULL::DECIMAL(10,2) AS billed_amount
  FROM h_appointments WHERE appointment_date IS NOT NULL
  UNION ALL
  SELECT make_date(year(treatment_date), month(treatment_date), 1), 0, 0, 1, 0, NULL FROM h_treatments WHERE treatment_date IS NOT NULL
  UNION ALL
  SELECT make_date(year(bill_date), month(bill_date), 1), 0, 0, 0, 1, amount FROM h_billing WHERE bill_date IS NOT NULL
) GROUP BY month
"""

REVENUE_BY_MONTH_AND_METHOD_SQL = WITH_ANALYTICS + """
SELECT make_date(year(bill_date), month(bill_date), 1) AS bill_month, payment_method, count(*) AS bills,
       CAST(sum(amount) AS DECIMAL(20,2)) AS billed_amount, count(*) - count(amount) AS missing_amount
FROM fact_billing GROUP BY 1, 2
"""

OUTSTANDING_BALANCE_BY_PATIENT_SQL = WITH_ANALYTICS + """
SELECT patient_id, count(*) AS pending_bills, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS pending_amount
FROM fact_billing WHERE lower(trim(payment_status)) = 'pending' AND patient_id IS NOT NULL GROUP BY 1
"""

DOCTOR_DAILY_WORKLOAD_SQL = WITH_ANALYTICS + """
SELECT doctor_id, appointment_date, count(*) AS appointments, count(DISTINCT patient_id) AS patients
FROM fact_appointments GROUP BY 1, 2
"""

NO_SHOW_RATE_BY_DOCTOR_SQL = WITH_ANALYTICS + """
SELECT doctor_id, no_shows, completed,
       CASE WHEN no_shows + completed > 0 THEN no_shows / (no_shows + completed) END AS no_show_rate
FROM (SELECT doctor_id,
             count(*) FILTER (WHERE regexp_replace(lower(status), '[ -]', '', 'g') = 'noshow') AS no_shows,
             count(*) FILTER (WHERE regexp_replace(lower(status), '[ -]', '', 'g') = 'completed') AS completed
      FROM fact_appointments GROUP BY 1)
"""

PATIENT_VISIT_GAPS_SQL = WITH_ANALYTICS + """
SELECT t.appointment_id, t.patient_id, t.appointment_date,
       CAST((SELECT t.appointment_date - max(u.appointment_date) FROM h_appointments u
             WHERE u.patient_id = t.patient_id AND u.appointment_date < t.appointment_date
               AND u.appointment_id IS NOT NULL) AS INTEGER) AS days_since_previous
FROM (SELECT DISTINCT appointment_id, patient_id, appointment_date FROM h_appointments
      WHERE appointment_id IS NOT NULL AND patient_id IS NOT NULL AND appointment_date IS NOT NULL) t
"""

CARE_EPISODES_SQL = WITH_ANALYTICS.rstrip() + """
, visits AS (SELECT patient_id, appointment_date, doctor_id FROM h_appointments
             WHERE patient_id IS NOT NULL AND appointment_date IS NOT NULL),
days AS (SELECT patient_id, appointment_date,
                lag(appointment_date) OVER (PARTITION BY patient_id ORDER BY appointment_date) AS prev
         FROM (SELECT DISTINCT patient_id, appointment_date FROM visits)),
numbered AS (SELECT patient_id, appointment_date,
                    sum(CASE WHEN prev IS NULL OR appointment_date - prev > 30 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY patient_id ORDER BY appointment_date) AS ep
             FROM days)
SELECT v.patient_id, min(v.appointment_date) AS episode_start, max(v.appointment_date) AS episode_end,
       count(*) AS appointments, count(DISTINCT v.doctor_id) AS distinct_doctors
FROM visits v JOIN numbered n ON n.patient_id = v.patient_id AND n.appointment_date = v.appointment_date
GROUP BY v.patient_id, n.ep
"""

ROLLING_7DAY_DOCTOR_LOAD_SQL = WITH_ANALYTICS + """
SELECT d.doctor_id, d.appointment_date, d.n AS appointments_day,
       (SELECT count(*) FROM h_appointments x WHERE x.doctor_id = d.doctor_id
          AND x.appointment_date BETWEEN d.appointment_date - 6 AND d.appointment_date) AS appointments_7d
FROM (SELECT doctor_id, appointment_date, count(*) AS n FROM h_appointments
      WHERE doctor_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY 1, 2) d
"""

LATE_ARRIVALS_SQL = WITH_ANALYTICS + """
SELECT entity, event_month, count(*) AS rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT 'appointments' AS entity, make_date(year(appointment_date), month(appointment_date), 1) AS event_month,
             CAST(timezone('UTC', landed_at) AS DATE) - appointment_date AS lag
      FROM h_appointments WHERE appointment_date IS NOT NULL
      UNION ALL
      SELECT 'treatments', make_date(year(treatment_date), month(treatment_date), 1), CAST(timezone('UTC', landed_at) AS DATE) - treatment_date
      FROM h_treatments WHERE treatment_date IS NOT NULL
      UNION ALL
      SELECT 'billing', make_date(year(bill_date), month(bill_date), 1), CAST(timezone('UTC', landed_at) AS DATE) - bill_date
      FROM h_billing WHERE bill_date IS NOT NULL)
GROUP BY 1, 2
"""

BILL_PATIENT_MISMATCH_SQL = """
SELECT DISTINCT b.bill_id, b.treatment_id, b.patient_id AS bill_patient_id, a.patient_id AS appointment_patient_id
FROM billing b JOIN treatments t ON t.treatment_id = b.treatment_id
JOIN appointments a ON a.appointment_id = t.appointment_id
WHERE b.patient_id IS NOT NULL AND a.patient_id IS NOT NULL AND b.patient_id <> a.patient_id
"""

PATIENT_360_SQL = WITH_CURRENT + """
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name,
       coalesce(v.n, 0) AS appointments, v.last_date AS last_appointment_date,
       coalesce(tr.n, 0) AS treatments, coalesce(b.n, 0) AS bills,
       CAST(coalesce(b.amount, 0) AS DECIMAL(20,2)) AS billed_amount
FROM cur_patients p
LEFT JOIN (SELECT patient_id, count(*) AS n, max(appointment_date) AS last_date FROM h_appointments GROUP BY 1) v
  ON v.patient_id = p.patient_id
LEFT JOIN (SELECT a.patient_id, count(*) AS n FROM h_appointments a
           JOIN h_treatments t ON t.appointment_id = a.appointment_id GROUP BY 1) tr ON tr.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, count(*) AS n, sum(amount) AS amount FROM h_billing GROUP BY 1) b
  ON b.patient_id = p.patient_id
"""

DOCTOR_SCORECARD_SQL = WITH_CURRENT + """
SELECT d.doctor_id, d.specialization, d.hospital_branch, coalesce(a.n, 0) AS appointments,
       coalesce(a.patients, 0) AS patients,
       CASE WHEN a.ns + a.done > 0 THEN a.ns / (a.ns + a.done) END AS no_show_rate
FROM cur_doctors d
LEFT JOIN (SELECT doctor_id, count(*) AS n, count(DISTINCT patient_id) AS patients,
                  count(*) FILTER (WHERE regexp_replace(lower(status), '[ -]', '', 'g') = 'noshow') AS ns,
                  count(*) FILTER (WHERE regexp_replace(lower(status), '[ -]', '', 'g') = 'completed') AS done
           FROM h_appointments GROUP BY 1) a ON a.doctor_id = d.doctor_id
"""

REGISTRATION_COHORT_RETENTION_SQL = WITH_CURRENT + """
, cohorts AS (SELECT patient_id, make_date(year(registration_date), month(registration_date), 1) AS cohort_month FROM cur_patients
              WHERE registration_date IS NOT NULL),
grid AS (SELECT cohort_month, count(*) AS cohort_size, unnest(range(0, 13)) AS month_offset
         FROM cohorts GROUP BY cohort_month)
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size,
       (SELECT count(DISTINCT c.patient_id) FROM cohorts c JOIN h_appointments a ON a.patient_id = c.patient_id
        WHERE c.cohort_month = g.cohort_month
          AND make_date(year(a.appointment_date), month(a.appointment_date), 1) = g.cohort_month + to_months(CAST(g.month_offset AS INTEGER)))
       AS active_patients
FROM grid g
"""

_PAIRS = """
, pairs AS (SELECT t.treatment_type, b.bill_id, t.treatment_id, b.amount FROM fact_treatments t
            JOIN fact_billing b ON b.treatment_id = t.treatment_id WHERE b.amount IS NOT NULL)"""

BILLED_AMOUNT_OUTLIERS_SQL = WITH_ANALYTICS.rstrip() + _PAIRS + """
, med AS (SELECT treatment_type, median(CAST(amount AS DECIMAL(12,3))) AS m FROM pairs GROUP BY 1),
dev AS (SELECT p.*, med.m, abs(p.amount - med.m) AS d FROM pairs p
        JOIN med ON med.treatment_type IS NOT DISTINCT FROM p.treatment_type),
mad AS (SELECT treatment_type, median(CAST(d AS DECIMAL(14,4))) AS mad FROM dev GROUP BY 1)
SELECT DISTINCT dev.bill_id, dev.treatment_id, dev.treatment_type, dev.amount, CAST(dev.m AS DOUBLE) AS median_amount,
       CAST(mad.mad AS DOUBLE) AS mad, CAST(dev.d AS DOUBLE) / CAST(mad.mad AS DOUBLE) AS deviation_ratio
FROM dev JOIN mad ON mad.treatment_type IS NOT DISTINCT FROM dev.treatment_type
WHERE mad.mad > 0 AND dev.d > 5 * mad.mad
"""


def branch_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments, completed visits and distinct patients per hospital branch and month."""
    return plans.branch_monthly_load(harmonized(spark, data_dir, "doctors"), harmonized(spark, data_dir, "appointments"))


def insurance_provider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills, billed amount and billed patients per insurance provider."""
    return plans.insurance_provider_mix(harmonized(spark, data_dir, "patients"), harmonized(spark, data_dir, "billing"))


BRANCH_MONTHLY_LOAD_SQL = WITH_CURRENT + """
SELECT coalesce(d.hospital_branch, 'unknown') AS hospital_branch,
       make_date(year(a.appointment_date), month(a.appointment_date), 1) AS month,
       count(*) AS appointments, count(*) FILTER (WHERE lower(trim(a.status)) = 'completed') AS completed,
       count(DISTINCT a.patient_id) AS patients
FROM h_appointments a LEFT JOIN cur_doctors d ON d.doctor_id = a.doctor_id
WHERE a.appointment_date IS NOT NULL
GROUP BY 1, 2
"""

INSURANCE_PROVIDER_MIX_SQL = WITH_CURRENT + """
SELECT coalesce(p.insurance_provider, 'unknown') AS insurance_provider, count(*) AS bills,
       CAST(sum(b.amount) AS DECIMAL(20,2)) AS billed_amount, count(DISTINCT b.patient_id) AS patients
FROM h_billing b LEFT JOIN cur_patients p ON p.patient_id = b.patient_id
GROUP BY 1
"""

DOCTOR_BRANCH_MOVES_SQL = WITH_ANALYTICS.rstrip() + """
, known AS (SELECT *, lag(hospital_branch) OVER w AS prev
            FROM h_doctors WHERE doctor_id IS NOT NULL AND trim(hospital_branch) <> ''
            WINDOW w AS (PARTITION BY doctor_id ORDER BY landed_at, src_file, src_line))
SELECT doctor_id,
       CAST(row_number() OVER (PARTITION BY doctor_id ORDER BY landed_at, src_file, src_line) AS INTEGER) AS move_number,
       prev AS from_branch, hospital_branch AS to_branch, landed_at AS moved_at
FROM known WHERE lower(trim(prev)) <> lower(trim(hospital_branch))
"""

APPOINTMENTS_WITH_DOCTOR_AT_VISIT_SQL = WITH_ANALYTICS.rstrip() + """
, marked AS (SELECT *, (first_name, last_name, specialization, phone_number, years_experience, hospital_branch, email) AS cur,
                    lag((first_name, last_name, specialization, phone_number, years_experience, hospital_branch, email)) OVER w AS prev,
                    row_number() OVER w AS n
             FROM h_doctors WHERE doctor_id IS NOT NULL WINDOW w AS (PARTITION BY doctor_id ORDER BY landed_at, src_file, src_line)),
starts AS (SELECT * FROM marked WHERE n = 1 OR prev IS DISTINCT FROM cur),
picked AS (SELECT d.doctor_id, d.appointment_date, v.specialization, v.hospital_branch, v.landed_at AS valid_from
           FROM (SELECT DISTINCT doctor_id, appointment_date FROM h_appointments) d
           JOIN starts v ON v.doctor_id = d.doctor_id AND d.appointment_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY d.doctor_id, d.appointment_date
                                      ORDER BY v.landed_at < d.appointment_date + INTERVAL 1 DAY DESC,
                                               CASE WHEN v.landed_at < d.appointment_date + INTERVAL 1 DAY THEN -n ELSE n END) = 1)
SELECT appointment_id, a.doctor_id, a.appointment_date, specialization, hospital_branch, valid_from AS doctor_valid_from, src_file, src_line
FROM h_appointments a LEFT JOIN picked p ON p.doctor_id = a.doctor_id AND p.appointment_date = a.appointment_date
"""

UNBILLED_TREATMENTS_SQL = WITH_ANALYTICS.rstrip() + """
, t AS (SELECT * FROM h_treatments WHERE treatment_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY landed_at DESC, src_file DESC, src_line DESC) = 1),
a AS (SELECT * FROM h_appointments
      QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY landed_at DESC, src_file DESC, src_line DESC) = 1),
cost AS (SELECT treatment_type, CAST(round(sum(amount) / count(amount), 2) AS DECIMAL(10,2)) AS expected_cost
         FROM fact_treatments JOIN fact_billing USING (treatment_id) GROUP BY treatment_type)
SELECT t.treatment_id, t.appointment_id, a.patient_id, t.treatment_type, t.treatment_date, cost.expected_cost
FROM t LEFT JOIN a ON a.appointment_id = t.appointment_id
LEFT JOIN cost ON cost.treatment_type IS NOT DISTINCT FROM t.treatment_type
WHERE t.treatment_id NOT IN (SELECT treatment_id FROM h_billing WHERE treatment_id IS NOT NULL)
"""
