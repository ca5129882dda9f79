"""Bounded-error estimates checked against exact answers computed by DuckDB."""

import math

from tests.compare import duck_rows
from wardflow.jobs import analytics
from wardflow.jobs.reference_sql import WITH_ANALYTICS


def test_distinct_patients_within_tolerance(spark, sf001):
    est = {r.doctor_id: r.est_patients for r in analytics.approx_distinct_patients_per_doctor(spark, sf001).collect()}
    _, exact = duck_rows(WITH_ANALYTICS + "SELECT doctor_id, count(DISTINCT patient_id) FROM h_appointments "
                         "WHERE doctor_id IS NOT NULL GROUP BY 1", sf001)
    exact = dict(exact)
    assert set(est) == set(exact)
    errors = [abs(est[d] - n) / n if n else abs(est[d]) for d, n in exact.items()]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_amount_quantiles_rank_error(spark, sf001):
    got = {r.treatment_type: r for r in analytics.approx_amount_quantiles_by_type(spark, sf001).collect()}
    _, rows = duck_rows(WITH_ANALYTICS + "SELECT t.treatment_type, b.amount FROM fact_treatments t "
                        "JOIN fact_billing b ON b.treatment_id = t.treatment_id", sf001)
    groups = {}
    for t, a in rows:
        groups.setdefault(t, []).append(a)
    assert set(got) == set(groups)
    for t, values in groups.items():
        vals = sorted(float(v) for v in values if v is not None)
        assert got[t].n_amounts == len(vals)
        if not vals:
            assert got[t].p50 is None
            continue
        n = len(vals)
        slack = max(1, math.floor(0.01 * n))
        for q, answer in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (t, q)


def test_heavy_hitter_patients_exact(spark, sf001):
    got = {r.patient_id: r.est_appointments for r in analytics.approx_heavy_hitter_patients(spark, sf001).collect()}
    _, rows = duck_rows("SELECT patient_id, count(*) FROM appointments WHERE patient_id IS NOT NULL GROUP BY 1",
                        sf001)
    _, total = duck_rows("SELECT count(*) FROM appointments", sf001)
    n = total[0][0]
    counts = dict(rows)
    must = {p for p, c in counts.items() if c >= 0.0001 * n}
    banned = {p for p, c in counts.items() if c < 0.00008 * n}
    assert must <= set(got) and not (banned & set(got))
    assert all(abs(got[p] - counts[p]) <= 0.00002 * n for p in got)
