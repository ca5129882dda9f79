"""Column expressions used by the cleaning rules and reports."""

from wardflow.functions.cleaning import (
    checked,
    contains_any,
    date_to_timestamp,
    digits_only,
    fit_width,
    full_name,
    map_categories,
    normalize_email,
    parse_amount,
    parse_date_dmy,
    parse_date_iso,
    parse_mixed_time,
    round_amount,
    shape_of,
    standardize_gender,
    standardize_payment_method,
    title_case,
    utc_date,
)

__all__ = [
    "checked",
    "contains_any",
    "date_to_timestamp",
    "digits_only",
    "fit_width",
    "full_name",
    "map_categories",
    "normalize_email",
    "parse_amount",
    "parse_date_dmy",
    "parse_date_iso",
    "parse_mixed_time",
    "round_amount",
    "shape_of",
    "standardize_gender",
    "standardize_payment_method",
    "title_case",
    "utc_date",
]
