import pytest

from tests.compare import assert_same
from wardflow.jobs import analytics, quality

CASES = [
    (analytics.appointment_hour_histogram, analytics.APPOINTMENT_HOUR_HISTOGRAM_SQL),
    (analytics.age_band_visit_mix, analytics.AGE_BAND_VISIT_MIX_SQL),
    (analytics.heavy_hitter_doctors, analytics.HEAVY_HITTER_DOCTORS_SQL),
    (analytics.top_patients_by_spend, analytics.TOP_PATIENTS_BY_SPEND_SQL),
    (analytics.doctor_monthly_rank, analytics.DOCTOR_MONTHLY_RANK_SQL),
    (analytics.specialization_revenue, analytics.SPECIALIZATION_REVENUE_SQL),
    (analytics.monthly_operations_kpis, analytics.MONTHLY_OPERATIONS_KPIS_SQL),
    (analytics.revenue_by_month_and_method, analytics.REVENUE_BY_MONTH_AND_METHOD_SQL),
    (analytics.outstanding_balance_by_patient, analytics.OUTSTANDING_BALANCE_BY_PATIENT_SQL),
    (analytics.doctor_daily_workload, analytics.DOCTOR_DAILY_WORKLOAD_SQL),
    (analytics.no_show_rate_by_doctor, analytics.NO_SHOW_RATE_BY_DOCTOR_SQL),
    (analytics.patient_visit_gaps, analytics.PATIENT_VISIT_GAPS_SQL),
    (analytics.care_episodes, analytics.CARE_EPISODES_SQL),
    (analytics.rolling_7day_doctor_load, analytics.ROLLING_7DAY_DOCTOR_LOAD_SQL),
    (analytics.late_arrivals, analytics.LATE_ARRIVALS_SQL),
    (analytics.bill_patient_mismatch, analytics.BILL_PATIENT_MISMATCH_SQL),
    (analytics.patient_360, analytics.PATIENT_360_SQL),
    (analytics.doctor_scorecard, analytics.DOCTOR_SCORECARD_SQL),
    (analytics.registration_cohort_retention, analytics.REGISTRATION_COHORT_RETENTION_SQL),
    (analytics.billed_amount_outliers, analytics.BILLED_AMOUNT_OUTLIERS_SQL),
    (analytics.branch_monthly_load, analytics.BRANCH_MONTHLY_LOAD_SQL),
    (analytics.insurance_provider_mix, analytics.INSURANCE_PROVIDER_MIX_SQL),
    (analytics.doctor_branch_moves, analytics.DOCTOR_BRANCH_MOVES_SQL),
    (analytics.unbilled_treatments, analytics.UNBILLED_TREATMENTS_SQL),
    (quality.schema_conformance_report, quality.SCHEMA_CONFORMANCE_REPORT_SQL),
    (quality.unparseable_values_report, quality.UNPARSEABLE_VALUES_REPORT_SQL),
    (quality.duplicate_ids_report, quality.DUPLICATE_IDS_REPORT_SQL),
    (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.unmapped_categories, quality.UNMAPPED_CATEGORIES_SQL),
    (quality.contact_format_profile, quality.CONTACT_FORMAT_PROFILE_SQL),
    (quality.distinct_spellings, quality.DISTINCT_SPELLINGS_SQL),
    (quality.dedup_resent_rows, quality.DEDUP_RESENT_ROWS_SQL),
    (quality.merge_dim_patients, quality.MERGE_DIM_PATIENTS_SQL),
    (quality.dim_doctors_history, quality.DIM_DOCTORS_HISTORY_SQL),
    (analytics.appointments_with_doctor_at_visit, analytics.APPOINTMENTS_WITH_DOCTOR_AT_VISIT_SQL),
    (quality.repair_quarantined_bills, quality.REPAIR_QUARANTINED_BILLS_SQL),
    (quality.resend_impact, quality.RESEND_IMPACT_SQL),
    (quality.validate_and_quarantine, quality.VALIDATE_AND_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_amount_at_exactly_the_limit_is_no_outlier(spark):
    from wardflow.plans.analytics import billed_amount_outliers

    # Made-up bills: median 10.00, deviation 0.09, so 10.45 lies at exactly five deviations.
    amounts = ["9.91", "10.00", "10.09", "10.45", "9.91", "10.00", "9.91", "10.46", "10.00"]
    pairs = spark.createDataFrame([(f"B{i}", f"T{i}", "MRI", a) for i, a in enumerate(amounts)], "bill_id string, treatment_id string, treatment_type string, a string")
    flagged = billed_amount_outliers(pairs.selectExpr("*", "cast(a as decimal(10,2)) as amount"))
    assert [str(r["amount"]) for r in flagged.collect()] == ["10.46"]


def test_checked_rows_hold_every_raw_row_once(spark):
    from wardflow.operators.quality import checked_rows
    from wardflow.schemas import ENTITIES

    # Made-up bills: one clean, one with an unreadable date, one with an unreadable amount.
    names = ENTITIES["billing"].columns
    values = [{"bill_id": "B1", "bill_date": "01/05/2023", "amount": "12.50"}, {"bill_id": "B2", "bill_date": "soon", "amount": "1"},
              {"bill_id": "B3", "bill_date": "02/05/2023", "amount": "free"}]
    raw = spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], ", ".join(f"{n} string" for n in names))
    rows = {(r["passed"], r["bill_id"], r["column_name"], r["raw_value"]) for r in checked_rows(raw, "billing").collect()}
    assert rows == {(True, "B1", None, None), (False, None, "bill_date", "soon"), (False, None, "amount", "free")}
