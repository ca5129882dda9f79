"""Declared layouts of the five entities in the raw, harmonized and analytics layers.

A layout is an ordered list of columns with a Spark type and, for text, the
declared maximum length in characters.  Raw columns are text (except
``years_experience``); typing happens while cleaning.  Three load columns
close every raw and harmonized table so each row can be traced to the line
of the landed file it came from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LOAD_COLUMNS = ("src_file", "src_line", "landed_at")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None


def _text(name: str, width: int | None) -> Column:
    return Column(name, T.StringType(), width)


@dataclass(frozen=True)
class Entity:
    """One hospital entity: its raw text layout and its typed layout."""

    name: str
    analytics_table: str
    raw: tuple[Column, ...]
    typed: tuple[Column, ...]
    id_column: str
    event_date: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [c.name for c in self.raw]

    def raw_struct(self, with_load: bool = False) -> T.StructType:
        fields = [T.StructField(c.name, c.dtype, True) for c in self.raw]
        if with_load:
            fields += load_fields()
        return T.StructType(fields)

    def typed_struct(self, with_load: bool = False) -> T.StructType:
        fields = [T.StructField(c.name, c.dtype, True) for c in self.typed]
        if with_load:
            fields += load_fields()
        return T.StructType(fields)

    def raw_widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.raw if c.width is not None}

    def typed_widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.typed if c.width is not None}


def load_fields() -> list[T.StructField]:
    return [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("src_line", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]


DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
LONG = T.LongType()

PATIENTS = Entity(
    name="patients",
    analytics_table="dim_patients",
    id_column="patient_id",
    raw=(
        _text("patient_id", 50),
        _text("first_name", 100),
        _text("last_name", 100),
        _text("gender", 50),
        _text("date_of_birth", 10),
        _text("contact_number", 20),
        _text("address", 255),
        _text("registration_date", 10),
        _text("insurance_provider", 100),
        _text("insurance_number", 50),
        _text("email", 255),
    ),
    typed=(
        _text("patient_id", 50),
        _text("first_name", 100),
        _text("last_name", 100),
        _text("gender", 1),
        Column("date_of_birth", DATE),
        _text("contact_number", 20),
        _text("address", 255),
        Column("registration_date", DATE),
        _text("insurance_provider", 100),
        _text("insurance_number", 50),
        _text("email", 255),
    ),
)

DOCTORS = Entity(
    name="doctors",
    analytics_table="dim_doctors",
    id_column="doctor_id",
    raw=(
        _text("doctor_id", 10),
        _text("first_name", 100),
        _text("last_name", 100),
        _text("specialization", 150),
        _text("phone_number", 50),
        Column("years_experience", LONG),
        _text("hospital_branch", 150),
        _text("email", 150),
    ),
    typed=(
        _text("doctor_id", 10),
        _text("first_name", 100),
        _text("last_name", 100),
        _text("specialization", 150),
        _text("phone_number", 50),
        Column("years_experience", LONG),
        _text("hospital_branch", 150),
        _text("email", 150),
    ),
)

APPOINTMENTS = Entity(
    name="appointments",
    analytics_table="fact_appointments",
    id_column="appointment_id",
    event_date="appointment_date",
    raw=(
        _text("appointment_id", 10),
        _text("patient_id", 10),
        _text("doctor_id", 10),
        _text("appointment_date", 10),
        _text("appointment_time", 20),
        _text("reason_for_visit", 255),
        _text("status", 50),
    ),
    # appointment_time is stored as HH:mm:ss text, which sorts like a time.
    typed=(
        _text("appointment_id", 10),
        _text("patient_id", 10),
        _text("doctor_id", 10),
        Column("appointment_date", DATE),
        _text("appointment_time", 8),
        _text("reason_for_visit", 255),
        _text("status", 50),
    ),
)

TREATMENTS = Entity(
    name="treatments",
    analytics_table="fact_treatments",
    id_column="treatment_id",
    event_date="treatment_date",
    raw=(
        _text("treatment_id", 10),
        _text("appointment_id", 10),
        _text("treatment_type", 150),
        _text("description", 255),
        _text("treatment_date", 10),
    ),
    typed=(
        _text("treatment_id", 10),
        _text("appointment_id", 10),
        _text("treatment_type", 150),
        _text("description", 255),
        Column("treatment_date", DATE),
    ),
)

BILLING = Entity(
    name="billing",
    analytics_table="fact_billing",
    id_column="bill_id",
    event_date="bill_date",
    raw=(
        _text("bill_id", 10),
        _text("patient_id", 10),
        _text("treatment_id", 10),
        _text("bill_date", 10),
        _text("amount", 20),
        _text("payment_method", 50),
        _text("payment_status", 50),
    ),
    typed=(
        _text("bill_id", 10),
        _text("patient_id", 10),
        _text("treatment_id", 10),
        Column("bill_date", DATE),
        Column("amount", MONEY),
        _text("payment_method", 50),
        _text("payment_status", 50),
    ),
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (PATIENTS, DOCTORS, APPOINTMENTS, TREATMENTS, BILLING)
}

# Facts and the reference each of their id columns makes to another table.
REFERENCES = (
    ("appointments", "patient_id", "patients", "patient_id"),
    ("appointments", "doctor_id", "doctors", "doctor_id"),
    ("treatments", "appointment_id", "appointments", "appointment_id"),
    ("billing", "treatment_id", "treatments", "treatment_id"),
    ("billing", "patient_id", "patients", "patient_id"),
)


def entity(name: str) -> Entity:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
