"""Sort order of the reports that promise one."""

import datetime as dt

from wardflow.jobs import reports as report_jobs
from wardflow.operators.ordering import sort_by_date, sort_by_key


def test_text_ids_sort_by_character_code(spark):
    df = spark.createDataFrame([("P999",), ("P1000",), (None,), ("p1",), ("P2",)], "id string")
    assert [r.id for r in sort_by_key(df, "id").collect()] == ["P1000", "P2", "P999", "p1", None]


def test_dates_newest_or_oldest_first_with_nulls_last(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),), (None,), (dt.date(2023, 5, 1),)], "d date")
    assert [r.d for r in sort_by_date(df, "d", True).collect()] == [dt.date(2024, 1, 2), dt.date(2023, 5, 1), None]
    assert [r.d for r in sort_by_date(df, "d", False).collect()] == [dt.date(2023, 5, 1), dt.date(2024, 1, 2), None]


def test_patients_by_id_order(spark, sf001):
    ids = [r.patient_id for r in report_jobs.patients_by_id(spark, sf001).collect()]
    non_null = [i for i in ids if i is not None]
    assert non_null == sorted(non_null, key=lambda s: s.encode("utf-8"))
    assert ids[len(non_null):] == [None] * (len(ids) - len(non_null))


def test_treatment_search_sorted_and_filtered(spark, sf001):
    newest = report_jobs.treatment_search(spark, sf001).collect()
    dates = [r.appointment_date for r in newest]
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True) and dates[len(known):] == [None] * (len(dates) - len(known))
    assert all("an" in r.patient_name.lower() for r in newest)
    oldest = [r.appointment_date for r in report_jobs.treatment_search(spark, sf001, newest_first=False).collect()]
    known = [d for d in oldest if d is not None]
    assert known == sorted(known)
    everyone = report_jobs.treatment_search(spark, sf001, term="").count()
    assert everyone == report_jobs.patient_treatment_details(spark, sf001).count()
