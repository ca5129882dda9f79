"""Edge cases of the column cleaning rules and of strict mode."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardflow.functions import cleaning as c
from wardflow.operators.harmonize import harmonize


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_gender(spark):
    assert apply(spark, c.standardize_gender, ["fEmAlE", "MALE", "F", "M", "", None, "Other"]) == [
        "F", "M", "O", "O", "O", "O", "O"]


def test_digits_only(spark):
    assert apply(spark, c.digits_only, ["+1 (555) 010-0001 x7", "n/a", None, "555.010.0001"]) == [
        "155501000017", "", None, "5550100001"]


def test_title_case(spark):
    assert apply(spark, c.title_case, ["GENERAL surgery", "ear-nose-throat", "  cardiology ", "a/b c", None]) == [
        "General Surgery", "Ear-nose-throat", "  Cardiology ", "A/b C", None]


def test_dmy_dates(spark):
    got = apply(spark, c.parse_date_dmy, ["3/4/2020", "29/02/2020", "31/02/2020", "2020-04-03", "03.04.2020",
                                           "unknown", "03/04/20", None, " 03/04/2020"])
    assert got == [dt.date(2020, 4, 3), dt.date(2020, 2, 29), None, None, None, None, None, None, None]


def test_iso_dates(spark):
    got = apply(spark, c.parse_date_iso, ["2023-1-5", "2023-01-05", "2023-13-01", "05/01/2023", None])
    assert got == [dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None]


def test_mixed_times(spark):
    values = ["12:05 AM", "12:05 pm", "7:05:00", "07:05 AM", "7:05 pm", "19:05", "13:05 pm", "7:05pm",
              "24:00:00", "noon", "9.30", "0:05 AM", "23:59:59", "7:05:00 PM", None]
    assert apply(spark, c.parse_mixed_time, values) == [
        "00:05:00", "12:05:00", "07:05:00", "07:05:00", "19:05:00", None, None, None,
        None, None, None, None, "23:59:59", None, None]


def test_amounts(spark):
    values = ["-5.00", "12.345", "1.234,56", "Rs. 500", "free", "1.2.3", "100000000", "$4,158.44",
              "USD 4158.44", "", "99999999.99", None]
    assert apply(spark, c.parse_amount, values) == [
        Decimal("5.00"), Decimal("12.35"), Decimal("1.23"), Decimal("0.50"), None, None, None,
        Decimal("4158.44"), Decimal("4158.44"), None, Decimal("99999999.99"), None]


def test_payment_methods(spark):
    values = ["C a s h", "credit-card", None, "Credit  Card", " Insurance", "CASH", "cheque"]
    assert apply(spark, c.standardize_payment_method, values) == [
        "Cash", "Unknown", "Unknown", "Credit Card", "Insurance", "Cash", "Unknown"]


def test_full_name_null_if_part_missing(spark):
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), ("Ann", None)], "a string, b string")
    assert [r[0] for r in df.select(c.full_name("a", "b")).collect()] == ["Ann Lee", None, None]


def test_width_rule_lenient_and_strict(spark):
    # An invented over-long address for the test.
    row = ("P1", "A", "B", "Male", "01/02/1990", "555", "x" * 256, "01/02/2020", "I", "N", "E@X.ORG", "f", 2, None)
    schema = ("patient_id string, first_name string, last_name string, gender string, date_of_birth string, "
              "contact_number string, address string, registration_date string, insurance_provider string, "
              "insurance_number string, email string, src_file string, src_line bigint, landed_at timestamp")
    df = spark.createDataFrame([row], schema)
    lenient = harmonize("patients", df).first()
    assert lenient.address is None and lenient.gender == "M" and lenient.email == "e@x.org"
    with pytest.raises(Exception, match="longer than 255"):
        harmonize("patients", df, strict=True).collect()


def test_strict_mode_fails_on_unconvertible_value(spark):
    schema = ("bill_id string, patient_id string, treatment_id string, bill_date string, amount string, "
              "payment_method string, payment_status string, src_file string, src_line bigint, landed_at timestamp")
    df = spark.createDataFrame([("B1", "P1", "T1", "01/01/2024", "free", "Cash", "Paid", "f", 2, None)], schema)
    assert harmonize("billing", df).first().amount is None
    with pytest.raises(Exception, match="cannot convert billing.amount"):
        harmonize("billing", df, strict=True).collect()


def test_a_trailing_line_break_is_no_part_of_a_value(spark):
    assert apply(spark, c.parse_mixed_time, ["7:05:00\n", "7:05 PM\n", "7:05:00"]) == [None, None, "07:05:00"]
