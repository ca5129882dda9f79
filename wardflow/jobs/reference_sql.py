"""Reference SQL (DuckDB dialect) for checking jobs against an independent engine.

The raw tables are registered as views under their entity names.  The
common table expressions below restate the cleaning rules in DuckDB's own
functions (``strptime``, ``TRY_CAST``) guarded by the same anchored
patterns, and each job module composes its report query on top of them.
"""

from __future__ import annotations

from wardflow.schemas import ENTITIES


def _fit(expr: str, name: str, width: int | None) -> str:
    if width is None:
        return f"{expr} AS {name}"
    return f"CASE WHEN length({expr}) > {width} THEN NULL ELSE {expr} END AS {name}"


DMY_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
    "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
)
ISO_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)
TIME_SQL = (
    "CASE WHEN upper({c}) LIKE '%AM%' OR upper({c}) LIKE '%PM%' THEN "
    "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}:[0-9]{{2}} [AaPp][Mm]$') "
    "THEN strftime(try_strptime({c}, '%I:%M %p'), '%H:%M:%S') END "
    "ELSE CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}$') "
    "THEN strftime(try_strptime({c}, '%H:%M:%S'), '%H:%M:%S') END END"
)
AMOUNT_SQL = "TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DECIMAL(10,2))"
GENDER_SQL = "CASE lower({c}) WHEN 'female' THEN 'F' WHEN 'male' THEN 'M' ELSE 'O' END"
METHOD_SQL = (
    "CASE lower(replace({c}, ' ', '')) WHEN 'insurance' THEN 'Insurance' "
    "WHEN 'creditcard' THEN 'Credit Card' WHEN 'cash' THEN 'Cash' ELSE 'Unknown' END"
)
DIGITS_SQL = "regexp_replace({c}, '[^0-9]', '', 'g')"
# Upper-case the first letter of each space-separated word, lower-case the rest.
INITCAP_SQL = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower({c}), ' '), "
    "lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') END"
)

RULES_SQL = {
    "patients": {
        "gender": GENDER_SQL,
        "date_of_birth": DMY_SQL,
        "contact_number": DIGITS_SQL,
        "registration_date": DMY_SQL,
        "email": "lower({c})",
    },
    "doctors": {"specialization": INITCAP_SQL, "phone_number": DIGITS_SQL, "email": "lower({c})"},
    "appointments": {"appointment_date": ISO_SQL, "appointment_time": TIME_SQL},
    "treatments": {"treatment_date": DMY_SQL},
    "billing": {"bill_date": DMY_SQL, "amount": AMOUNT_SQL, "payment_method": METHOD_SQL},
}


def cleaned_select(entity: str) -> str:
    """``SELECT`` of an entity's cleaned rows with the load columns kept."""
    spec = ENTITIES[entity]
    rules = RULES_SQL[entity]
    parts = []
    for col in spec.typed:
        expr = rules.get(col.name, "{c}").format(c=col.name)
        parts.append(_fit(expr, col.name, col.width))
    return f"SELECT {', '.join(parts)}, src_file, src_line, landed_at FROM {entity}"


def analytics_select(entity: str) -> str:
    spec = ENTITIES[entity]
    return f"SELECT {', '.join(c.name for c in spec.typed)} FROM h_{entity}"


# Cleaned (h_<entity>) and published (<analytics table>) rows of all five entities.
WITH_ANALYTICS = "WITH " + ",\n".join(
    [f"h_{name} AS ({cleaned_select(name)})" for name in ENTITIES]
    + [f"{spec.analytics_table} AS ({analytics_select(name)})" for name, spec in ENTITIES.items()]
) + "\n"
