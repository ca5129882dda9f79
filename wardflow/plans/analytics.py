"""Operational analytics over the cleaned tables.

Inputs are harmonized DataFrames (cleaned rows with their load columns) or,
where a report is about the feed itself, raw DataFrames.  Joins to a
dimension always come after the fact side has been aggregated to one row
per join key, so a hot doctor or patient costs one row per partition
before the shuffle instead of one per appointment.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.cleaning import full_name, utc_date
from wardflow.operators.aggregates import exact_sum, sum_or_zero
from wardflow.operators.statistics import exact_median_by
from wardflow.operators.versions import newest_row
from wardflow.session import shared_dir

PATIENT_ATTRIBUTES = (
    "first_name", "last_name", "gender", "date_of_birth", "contact_number", "address",
    "registration_date", "insurance_provider", "insurance_number", "email",
)
DOCTOR_ATTRIBUTES = (
    "first_name", "last_name", "specialization", "phone_number", "years_experience", "hospital_branch", "email",
)

# Age bands at the time of a visit, as (label, lowest age, highest age or None).
AGE_BANDS = (("0-17", 0, 17), ("18-39", 18, 39), ("40-64", 40, 64), ("65+", 65, None))


def is_completed(status: str = "status") -> Column:
    return F.lower(F.trim(F.col(status))) == "completed"


def folded_status(status: str = "status") -> Column:
    """Status lower-cased with spaces and hyphens removed (``No-show`` -> ``noshow``)."""
    return F.regexp_replace(F.lower(F.col(status)), "[ -]", "")


def is_no_show(status: str = "status") -> Column:
    return folded_status(status) == "noshow"


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def current_patients(h_patients: DataFrame) -> DataFrame:
    """Newest cleaned version of each patient id."""
    return newest_row(h_patients, "patient_id", list(PATIENT_ATTRIBUTES))


def current_doctors(h_doctors: DataFrame) -> DataFrame:
    """Newest cleaned version of each doctor id."""
    return newest_row(h_doctors, "doctor_id", list(DOCTOR_ATTRIBUTES))


def appointment_hour_histogram(h_appointments: DataFrame) -> DataFrame:
    """Appointments per hour of the cleaned time and raw status."""
    hour = F.substring("appointment_time", 1, 2).cast("int").alias("hour")
    return h_appointments.groupBy(hour, "status").agg(F.count(F.lit(1)).alias("appointments"))


def completed_years(born: Column, on: Column) -> Column:
    """Whole years completed between two dates."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("unknown")


def age_band_visit_mix(h_patients: DataFrame, h_appointments: DataFrame) -> DataFrame:
    """Appointments per age band at the visit and reason for visit."""
    born = current_patients(h_patients).select("patient_id", "date_of_birth")
    visits = h_appointments.groupBy("patient_id", "appointment_date", "reason_for_visit").agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = visits.join(born, "patient_id", "left")
    band = age_band(completed_years(F.col("date_of_birth"), F.col("appointment_date"))).alias("age_band")
    return joined.groupBy(band, "reason_for_visit").agg(F.sum("_n").cast("bigint").alias("appointments"))


def heavy_hitter_doctors(raw_appointments: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` doctor ids with most rows, with their share of all rows."""
    total = raw_appointments.agg(F.count(F.lit(1))).scalar()
    counts = raw_appointments.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments")
    )
    best = counts.orderBy(F.desc("appointments"), F.asc("doctor_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("appointments"), F.asc("doctor_id")))
    return best.select(
        rank.cast("int").alias("rank"), "doctor_id", "appointments",
        (F.col("appointments") / total).cast("double").alias("share"),
    )


def top_patients_by_spend(h_billing: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` patients by total billed amount, ranked 1..top."""
    totals = h_billing.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        exact_sum("amount").alias("total_billed"), F.count(F.lit(1)).alias("bills")
    ).where(F.col("total_billed").isNotNull())
    best = totals.orderBy(F.desc("total_billed"), F.asc("patient_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("total_billed"), F.asc("patient_id")))
    return best.select(rank.cast("int").alias("rank"), "patient_id", "total_billed", "bills")


def doctor_monthly_rank(h_appointments: DataFrame, top: int = 10) -> DataFrame:
    """Doctors ranked within each month by completed appointments; ranks up to ``top``."""
    done = h_appointments.where(
        is_completed() & F.col("doctor_id").isNotNull() & F.col("appointment_date").isNotNull()
    )
    per = done.groupBy(month_of("appointment_date").alias("month"), "doctor_id").agg(
        F.count(F.lit(1)).alias("completed")
    )
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("completed")))
    return per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def bill_chains(h_billing: DataFrame, h_treatments: DataFrame, h_appointments: DataFrame) -> DataFrame:
    """Each bill with its treatment and that treatment's appointment (exact ids, repeats multiply)."""
    b = h_billing.select("bill_id", "treatment_id", F.col("patient_id").alias("bill_patient_id"), "amount")
    t = h_treatments.select("treatment_id", "appointment_id")
    a = h_appointments.select("appointment_id", "doctor_id", F.col("patient_id").alias("appointment_patient_id"))
    return b.join(t, "treatment_id", "inner").join(a, "appointment_id", "inner")


def specialization_revenue(h_doctors: DataFrame, h_appointments: DataFrame, h_treatments: DataFrame,
                           h_billing: DataFrame) -> DataFrame:
    """Bills and billed amount per specialization of the doctor behind each bill."""
    per_doctor = bill_chains(h_billing, h_treatments, h_appointments).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("_bills"), F.sum("amount").alias("_amount")
    )
    spec = current_doctors(h_doctors).select("doctor_id", "specialization")
    joined = per_doctor.join(spec, "doctor_id", "left")
    label = F.coalesce(F.col("specialization"), F.lit("unknown")).alias("specialization")
    return joined.groupBy(label).agg(
        F.sum("_bills").cast("bigint").alias("bills"), exact_sum("_amount").alias("billed_amount")
    )


def monthly_operations_kpis(h_appointments: DataFrame, h_treatments: DataFrame, h_billing: DataFrame) -> DataFrame:
    """One row per month: appointment, completed, treatment and bill counts and billed amount."""
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("decimal(20,2)")
    a = h_appointments.where(F.col("appointment_date").isNotNull()).groupBy(
        month_of("appointment_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("appointments"), F.count(F.when(is_completed(), 1)).alias("completed")) \
        .select("month", "appointments", "completed", zero.alias("treatments"), zero.alias("bills"),
                none.alias("billed_amount"))
    t = h_treatments.where(F.col("treatment_date").isNotNull()).groupBy(
        month_of("treatment_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("treatments")).select(
        "month", zero.alias("appointments"), zero.alias("completed"), "treatments", zero.alias("bills"),
        none.alias("billed_amount"))
    b = h_billing.where(F.col("bill_date").isNotNull()).groupBy(month_of("bill_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"), exact_sum("amount").alias("billed_amount")
    ).select("month", zero.alias("appointments"), zero.alias("completed"), zero.alias("treatments"), "bills",
             "billed_amount")
    return a.unionByName(t).unionByName(b).groupBy("month").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("appointments", "completed", "treatments", "bills")],
        exact_sum("billed_amount").alias("billed_amount"),
    )


def revenue_by_month_and_method(fact_billing: DataFrame) -> DataFrame:
    """Bills, billed amount and bills without an amount per bill month and payment method."""
    return fact_billing.groupBy(month_of("bill_date").alias("bill_month"), "payment_method").agg(
        F.count(F.lit(1)).alias("bills"),
        exact_sum("amount").alias("billed_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("missing_amount"),
    )


def outstanding_balance_by_patient(fact_billing: DataFrame) -> DataFrame:
    """Pending bills and their amount per patient."""
    pending = fact_billing.where(
        (F.lower(F.trim("payment_status")) == "pending") & F.col("patient_id").isNotNull()
    )
    return pending.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("pending_bills"), sum_or_zero("amount").alias("pending_amount")
    )


def doctor_daily_workload(fact_appointments: DataFrame) -> DataFrame:
    """Appointments and distinct patients per doctor and day."""
    return fact_appointments.groupBy("doctor_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("appointments"), F.count_distinct("patient_id").alias("patients")
    )


def no_show_counts(appointments: DataFrame) -> DataFrame:
    """No-shows, completed visits and their rate per doctor id (null included)."""
    folded = folded_status()
    counts = appointments.groupBy("doctor_id").agg(
        F.count(F.when(folded == "noshow", 1)).alias("no_shows"),
        F.count(F.when(folded == "completed", 1)).alias("completed"),
    )
    seen = F.col("no_shows") + F.col("completed")
    return counts.withColumn("no_show_rate", F.when(seen > 0, F.col("no_shows") / seen).cast("double"))


def no_show_rate_by_doctor(fact_appointments: DataFrame) -> DataFrame:
    return no_show_counts(fact_appointments)


def late_arrivals(facts: dict[str, tuple[DataFrame, str]], late_days: int = 7) -> DataFrame:
    """Rows, late rows and greatest lag (days from event date to UTC landing date) per entity and month."""
    parts = []
    for entity, (df, event) in facts.items():
        lag = F.datediff(utc_date("landed_at"), F.col(event))
        parts.append(df.where(F.col(event).isNotNull()).groupBy(month_of(event).alias("event_month")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag > late_days, 1)).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        ).select(F.lit(entity).alias("entity"), "event_month", "rows", "late_rows", "max_lag_days"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bill_patient_mismatch(raw_appointments: DataFrame, raw_treatments: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """Bills charged to a patient other than the one whose appointment produced the treatment."""
    chains = bill_chains(raw_billing, raw_treatments, raw_appointments)
    bad = chains.where(
        F.col("bill_patient_id").isNotNull() & F.col("appointment_patient_id").isNotNull()
        & (F.col("bill_patient_id") != F.col("appointment_patient_id"))
    )
    return bad.select("bill_id", "treatment_id", "bill_patient_id", "appointment_patient_id").distinct()


def patient_360(h_patients: DataFrame, h_appointments: DataFrame, h_treatments: DataFrame,
                h_billing: DataFrame) -> DataFrame:
    """One row per patient: name, visits, last visit date, treatments, bills and billed amount."""
    people = current_patients(h_patients).select(
        "patient_id", full_name("first_name", "last_name").alias("patient_name")
    )
    visits = h_appointments.where(F.col("patient_id").isNotNull())
    per_visit_treatments = h_treatments.where(F.col("appointment_id").isNotNull()).groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("_t")
    )
    treated = visits.select("patient_id", "appointment_id").join(per_visit_treatments, "appointment_id", "inner") \
        .groupBy("patient_id").agg(F.sum("_t").cast("bigint").alias("treatments"))
    seen = visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"), F.max("appointment_date").alias("last_appointment_date")
    )
    billed = h_billing.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("bills"), exact_sum("amount").alias("_amount")
    )
    out = people.join(seen, "patient_id", "left").join(treated, "patient_id", "left").join(billed, "patient_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "patient_id", "patient_name",
        F.coalesce("appointments", zero).alias("appointments"), "last_appointment_date",
        F.coalesce("treatments", zero).alias("treatments"), F.coalesce("bills", zero).alias("bills"),
        F.coalesce("_amount", F.lit(0).cast("decimal(20,2)")).alias("billed_amount"),
    )


def doctor_scorecard(h_doctors: DataFrame, h_appointments: DataFrame) -> DataFrame:
    """One row per doctor: current specialization and branch, workload, patients and no-show rate."""
    doctors = current_doctors(h_doctors).select("doctor_id", "specialization", "hospital_branch")
    visits = h_appointments.where(F.col("doctor_id").isNotNull())
    load = visits.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"), F.count_distinct("patient_id").alias("patients")
    )
    rates = no_show_counts(visits).select("doctor_id", "no_show_rate")
    out = doctors.join(load, "doctor_id", "left").join(rates, "doctor_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "doctor_id", "specialization", "hospital_branch",
        F.coalesce("appointments", zero).alias("appointments"), F.coalesce("patients", zero).alias("patients"),
        "no_show_rate",
    )


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def registration_cohort_retention(h_patients: DataFrame, h_appointments: DataFrame, months: int = 12) -> DataFrame:
    """Per registration-month cohort: its size and the patients active in each of the next ``months`` months."""
    cohorts = current_patients(h_patients).where(F.col("registration_date").isNotNull()).select(
        "patient_id", month_of("registration_date").alias("cohort_month")
    )
    active_months = h_appointments.where(
        F.col("patient_id").isNotNull() & F.col("appointment_date").isNotNull()
    ).select("patient_id", month_of("appointment_date").alias("month")).distinct()
    offsets = cohorts.join(active_months, "patient_id", "inner").select(
        "cohort_month", "patient_id",
        (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).alias("month_offset"),
    ).where(F.col("month_offset").between(0, months))
    active = offsets.groupBy("cohort_month", "month_offset").agg(F.count_distinct("patient_id").alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month_offset"))
    return grid.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
        F.coalesce("active", F.lit(0).cast("bigint")).alias("active_patients"),
    )


def billed_amount_outliers(pairs: DataFrame, factor: Decimal = Decimal(5)) -> DataFrame:
    """Treatment-bill pairs whose amount lies more than ``factor`` median absolute deviations from the type's median.

    Both medians come from counts per type and amount; only flagged amounts
    are joined back to the pairs.  All comparisons are exact decimals.
    """
    shared_dir(pairs.sparkSession)
    counts = pairs.where(F.col("amount").isNotNull()).groupBy("treatment_type", "amount").agg(
        F.count(F.lit(1)).alias("_times")).checkpoint()
    med = exact_median_by(counts, ["treatment_type"], "amount", "median_amount", "_times").select(
        F.col("treatment_type").alias("_type"), "median_amount")
    with_dev = counts.join(med, counts["treatment_type"].eqNullSafe(med["_type"]), "inner").select(
        "treatment_type", "amount", "_times", "median_amount",
        F.abs(F.col("amount") - F.col("median_amount")).alias("_dev"),
    ).checkpoint()
    mad = exact_median_by(with_dev, ["treatment_type"], "_dev", "mad", "_times").select(
        F.col("treatment_type").alias("_type"), "mad")
    joined = with_dev.join(mad, with_dev["treatment_type"].eqNullSafe(mad["_type"]), "inner")
    flagged = joined.where((F.col("mad") > 0) & (F.col("_dev") > F.col("mad") * F.lit(factor))).select(
        F.col("treatment_type").alias("_of"), F.col("amount").alias("_amount"), "median_amount", "mad", "_dev")
    same = pairs["treatment_type"].eqNullSafe(flagged["_of"]) & (pairs["amount"] == flagged["_amount"])
    return pairs.join(flagged, same, "inner").select(
        "bill_id", "treatment_id", "treatment_type", "amount",
        F.col("median_amount").cast("double").alias("median_amount"),
        F.col("mad").cast("double").alias("mad"),
        (F.col("_dev") / F.col("mad")).cast("double").alias("deviation_ratio"),
    ).distinct()


ARRIVAL_ORDER = ("landed_at", "src_file", "src_line")


def doctor_branch_moves(h_doctors: DataFrame) -> DataFrame:
    """Changes of a doctor's branch from one arrival to the next; case and surrounding spaces don't count.

    Rows without a branch are passed over, so a gap between two spells at one
    branch is no move.
    """
    arrivals = Window.partitionBy("doctor_id").orderBy(*ARRIVAL_ORDER)
    known = h_doctors.where(F.col("doctor_id").isNotNull() & (F.trim("hospital_branch") != ""))
    known = known.withColumn("from_branch", F.lag("hospital_branch").over(arrivals))
    moves = known.where(F.lower(F.trim("from_branch")) != F.lower(F.trim("hospital_branch")))
    return moves.select(
        "doctor_id", F.row_number().over(arrivals).alias("move_number"), "from_branch",
        F.col("hospital_branch").alias("to_branch"), F.col("landed_at").alias("moved_at"))


def unbilled_treatments(h_treatments: DataFrame, h_appointments: DataFrame, h_billing: DataFrame,
                        costs: DataFrame) -> DataFrame:
    """The latest row of each treatment that no bill refers to, with patient and expected cost.

    ``costs`` holds the average cost per treatment type.
    """
    def latest(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
        last = F.max_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("_last")
        return rows.where(F.col(key).isNotNull()).groupBy(key).agg(last).select(key, "_last.*")

    billed = h_billing.select("treatment_id").where(F.col("treatment_id").isNotNull())
    open_rows = h_treatments.join(billed, "treatment_id", "left_anti")
    treatments = latest(open_rows, "treatment_id", ["appointment_id", "treatment_type", "treatment_date"])
    patients = latest(h_appointments, "appointment_id", ["patient_id"])
    expected = costs.select(F.col("treatment_type").alias("_type"), F.col("avg_treatment_cost").cast("decimal(10,2)").alias("expected_cost"))
    return treatments.join(patients, "appointment_id", "left").join(
        expected, F.col("treatment_type").eqNullSafe(F.col("_type")), "left",
    ).select("treatment_id", "appointment_id", "patient_id", "treatment_type", "treatment_date", "expected_cost")


def branch_monthly_load(h_doctors: DataFrame, h_appointments: DataFrame) -> DataFrame:
    """Appointments, completed visits and distinct patients per hospital branch and month.

    Each appointment counts at the branch of its doctor's current version;
    appointments of unknown doctors or doctors without a branch count under
    ``unknown``.  Rows with a null appointment date are left out.
    """
    visits = h_appointments.where(F.col("appointment_date").isNotNull())
    per_doctor = visits.groupBy("doctor_id", month_of("appointment_date").alias("month"), "patient_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(is_completed(), 1)).alias("_done"))
    branch = current_doctors(h_doctors).select("doctor_id", "hospital_branch")
    joined = per_doctor.join(branch, "doctor_id", "left")
    label = F.coalesce(F.col("hospital_branch"), F.lit("unknown")).alias("hospital_branch")
    return joined.groupBy(label, "month").agg(
        F.sum("_n").cast("bigint").alias("appointments"), F.sum("_done").cast("bigint").alias("completed"),
        F.count_distinct("patient_id").alias("patients"))


def insurance_provider_mix(h_patients: DataFrame, h_billing: DataFrame) -> DataFrame:
    """Bills, billed amount and distinct patients per insurance provider of the billed patient.

    The provider is that of the patient's current version; bills of unknown
    patients or patients without a provider count under ``unknown``.
    """
    per_patient = h_billing.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_bills"), F.sum("amount").alias("_amount"))
    provider = current_patients(h_patients).select("patient_id", "insurance_provider")
    joined = per_patient.join(provider, "patient_id", "left")
    label = F.coalesce(F.col("insurance_provider"), F.lit("unknown")).alias("insurance_provider")
    return joined.groupBy(label).agg(
        F.sum("_bills").cast("bigint").alias("bills"), exact_sum("_amount").alias("billed_amount"),
        F.count("patient_id").alias("patients"))
