"""Cleaning rules that turn raw text rows into typed harmonized rows.

Each rule keeps every row and the column order, rewrites some columns under
their own names and passes the rest through, then holds the result to the
typed layout (types and declared widths).  Load columns are carried so each
cleaned row still names the file line it came from.  A rule is a plain
``DataFrame -> DataFrame`` function, so the same code cleans a whole table
in a batch rebuild and only new rows in a streaming job.

``strict=False`` (lenient) turns unconvertible values and over-long text
into null; ``strict=True`` fails the job on the first such value, so nothing
is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import cleaning as c
from wardflow.operators.projection import project
from wardflow.schemas import APPOINTMENTS, BILLING, DOCTORS, ENTITIES, LOAD_COLUMNS, PATIENTS, TREATMENTS, Entity
from wardflow.sources.tables import conform_to_schema


def patient_rules(strict: bool = False) -> dict[str, Column]:
    return {
        "gender": c.standardize_gender("gender"),
        "date_of_birth": c.checked(
            "date_of_birth", c.parse_date_dmy("date_of_birth"), "patients.date_of_birth", strict
        ),
        "contact_number": c.digits_only("contact_number"),
        "registration_date": c.checked(
            "registration_date", c.parse_date_dmy("registration_date"), "patients.registration_date", strict
        ),
        "email": c.normalize_email("email"),
    }


def doctor_rules(strict: bool = False) -> dict[str, Column]:
    return {
        "specialization": c.title_case("specialization"),
        "phone_number": c.digits_only("phone_number"),
        "email": c.normalize_email("email"),
    }


def appointment_rules(strict: bool = False) -> dict[str, Column]:
    return {
        "appointment_date": c.checked(
            "appointment_date", c.parse_date_iso("appointment_date"), "appointments.appointment_date", strict
        ),
        "appointment_time": c.checked(
            "appointment_time", c.parse_mixed_time("appointment_time"), "appointments.appointment_time", strict
        ),
    }


def treatment_rules(strict: bool = False) -> dict[str, Column]:
    return {
        "treatment_date": c.checked(
            "treatment_date", c.parse_date_dmy("treatment_date"), "treatments.treatment_date", strict
        ),
    }


def billing_rules(strict: bool = False) -> dict[str, Column]:
    return {
        "bill_date": c.checked("bill_date", c.parse_date_dmy("bill_date"), "billing.bill_date", strict),
        "amount": c.checked("amount", c.parse_amount("amount"), "billing.amount", strict),
        "payment_method": c.standardize_payment_method("payment_method"),
    }


RULES: dict[str, Callable[[bool], dict[str, Column]]] = {
    "patients": patient_rules,
    "doctors": doctor_rules,
    "appointments": appointment_rules,
    "treatments": treatment_rules,
    "billing": billing_rules,
}


def apply_rules(raw: DataFrame, spec: Entity, strict: bool = False) -> DataFrame:
    """Applies an entity's column rules and holds the rows to its typed layout."""
    cleaned = project(raw, RULES[spec.name](strict))
    return conform_to_schema(cleaned, spec.typed, strict=strict, keep=LOAD_COLUMNS, table=spec.name)


def harmonize_patients(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Gender code, day/month/year dates, digits-only phone and lower-case e-mail."""
    return apply_rules(raw, PATIENTS, strict)


def harmonize_doctors(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Title-case specialization, digits-only phone and lower-case e-mail."""
    return apply_rules(raw, DOCTORS, strict)


def harmonize_appointments(raw: DataFrame, strict: bool = False) -> DataFrame:
    """ISO appointment date and mixed 12/24-hour time as ``HH:mm:ss`` text."""
    return apply_rules(raw, APPOINTMENTS, strict)


def harmonize_treatments(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Day/month/year treatment date."""
    return apply_rules(raw, TREATMENTS, strict)


def harmonize_billing(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Day/month/year bill date, amount text as money, payment method mapped to four values."""
    return apply_rules(raw, BILLING, strict)


def harmonize(entity: str, raw: DataFrame, strict: bool = False) -> DataFrame:
    """The cleaning rule of the named entity."""
    return apply_rules(raw, ENTITIES[entity], strict)


def conversion_columns(entity: str) -> list[tuple[str, Column]]:
    """Columns with a conversion rule (dates, times, amounts) and their lenient cleaned values."""
    rules = RULES[entity](False)
    converted = {
        "patients": ["date_of_birth", "registration_date"],
        "doctors": [],
        "appointments": ["appointment_date", "appointment_time"],
        "treatments": ["treatment_date"],
        "billing": ["bill_date", "amount"],
    }[entity]
    return [(name, rules[name]) for name in converted]


def cleaned_values(entity: str) -> dict[str, Column]:
    """Every column's lenient cleaned value, before the width rule, by column name."""
    rules = RULES[entity](False)
    return {col.name: rules.get(col.name, F.col(col.name)) for col in ENTITIES[entity].typed}
