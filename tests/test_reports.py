import pytest

from tests.compare import assert_same
from wardflow.jobs import cleaning, reports

CASES = [
    (cleaning.harmonize_patients, cleaning.HARMONIZE_PATIENTS_SQL),
    (cleaning.harmonize_doctors, cleaning.HARMONIZE_DOCTORS_SQL),
    (cleaning.harmonize_appointments, cleaning.HARMONIZE_APPOINTMENTS_SQL),
    (cleaning.harmonize_treatments, cleaning.HARMONIZE_TREATMENTS_SQL),
    (cleaning.harmonize_billing, cleaning.HARMONIZE_BILLING_SQL),
    (cleaning.publish_dim_patients, cleaning.PUBLISH_DIM_PATIENTS_SQL),
    (cleaning.publish_dim_doctors, cleaning.PUBLISH_DIM_DOCTORS_SQL),
    (cleaning.publish_fact_appointments, cleaning.PUBLISH_FACT_APPOINTMENTS_SQL),
    (cleaning.publish_fact_treatments, cleaning.PUBLISH_FACT_TREATMENTS_SQL),
    (cleaning.publish_fact_billing, cleaning.PUBLISH_FACT_BILLING_SQL),
    (reports.doctor_count_by_specialization, reports.DOCTOR_COUNT_BY_SPECIALIZATION_SQL),
    (reports.patient_treatment_details, reports.PATIENT_TREATMENT_DETAILS_SQL),
    (reports.avg_treatment_cost_by_type, reports.AVG_TREATMENT_COST_BY_TYPE_SQL),
    (reports.treatment_search, reports.TREATMENT_SEARCH_SQL),
    (reports.treatment_bill_pairs, reports.TREATMENT_BILL_PAIRS_SQL),
    (reports.patients_by_id, reports.PATIENTS_BY_ID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
