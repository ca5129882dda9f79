"""Column cleaning rules as native Spark expressions.

Every function takes and returns a ``Column`` so it can be applied across a
table inside whole-stage code generation: no Python runs per row.  Parsing
rules are written as anchored regular expressions followed by a ``try_``
conversion, so a value of the wrong form becomes null instead of being
guessed at.  ``checked`` and ``fit_width`` turn those nulls, and values that
exceed a declared width, into errors when a load runs in strict mode.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Day/month/four-digit-year with one- or two-digit day and month.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Four-digit-year-month-day with one- or two-digit month and day.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# 12-hour clock: hour 1-12, two-digit minutes, one space, AM or PM in any case.
TIME_12H_PATTERN = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])\z"
# 24-hour clock: hour 0-23, two-digit minutes and seconds.
TIME_24H_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

# Payment method spellings after removing spaces and lower-casing, and their
# standard names; anything else is Unknown.
PAYMENT_METHODS = {"insurance": "Insurance", "creditcard": "Credit Card", "cash": "Cash"}
PAYMENT_DEFAULT = "Unknown"

# Gender spellings after lower-casing and their codes; anything else is O.
GENDER_CODES = {"female": "F", "male": "M"}
GENDER_DEFAULT = "O"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_categories(c: ColumnOrName, mapping: Mapping[str, str], default: str | None) -> Column:
    """Searched CASE on equality: the first matching key wins, null takes the default."""
    c = _col(c)
    items = list(mapping.items())
    if not items:
        return F.lit(default)
    expr = F.when(c == items[0][0], F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(c == key, F.lit(value))
    return expr.otherwise(F.lit(default))


def contains_any(c: ColumnOrName, tokens: Iterable[str]) -> Column:
    """Case-folded substring test joined by OR (``UPPER(c) LIKE '%TOKEN%' OR ...``)."""
    up = F.upper(_col(c))
    tests = [up.contains(t.upper()) for t in tokens]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def standardize_gender(c: ColumnOrName) -> Column:
    """``female`` -> F and ``male`` -> M in any case; everything else, null included, -> O."""
    return map_categories(F.lower(_col(c)), GENDER_CODES, GENDER_DEFAULT)


def digits_only(c: ColumnOrName) -> Column:
    """Removes every character that is not an ASCII digit; the result stays text."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def normalize_email(c: ColumnOrName) -> Column:
    """Lower-cases an e-mail address without validating it."""
    return F.lower(_col(c))


def title_case(c: ColumnOrName) -> Column:
    """Upper-cases the first letter of each space-separated word and lower-cases the rest.

    Hyphens and slashes do not start words; spaces are kept as they are.
    """
    return F.initcap(_col(c))


def parse_date_dmy(c: ColumnOrName) -> Column:
    """Reads ``d/m/yyyy`` text (one- or two-digit day and month) as a date, else null."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_date_iso(c: ColumnOrName) -> Column:
    """Reads ``yyyy-m-d`` text (one- or two-digit month and day) as a date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_mixed_time(c: ColumnOrName) -> Column:
    """Normalises a 12- or 24-hour clock time to ``HH:mm:ss`` text.

    Text that contains AM or PM (in any case) must be a 12-hour time without
    seconds; any other text must be a 24-hour time with seconds.  Anything
    else is null.  ``12:05 AM`` is ``00:05:00`` and ``12:05 PM`` is ``12:05:00``.
    """
    c = _col(c)
    is_12h = contains_any(c, ("AM", "PM"))
    h12 = F.regexp_extract(c, TIME_12H_PATTERN, 1).cast("int")
    pm = F.upper(F.regexp_extract(c, TIME_12H_PATTERN, 3)) == "PM"
    hour12 = (h12 % 12) + F.when(pm, 12).otherwise(0)
    as_12h = F.format_string("%02d:%s:00", hour12, F.regexp_extract(c, TIME_12H_PATTERN, 2))
    as_24h = F.format_string(
        "%02d:%s:%s",
        F.regexp_extract(c, TIME_24H_PATTERN, 1).cast("int"),
        F.regexp_extract(c, TIME_24H_PATTERN, 2),
        F.regexp_extract(c, TIME_24H_PATTERN, 3),
    )
    return (
        F.when(is_12h & c.rlike(TIME_12H_PATTERN), as_12h)
        .when(~is_12h & c.rlike(TIME_24H_PATTERN), as_24h)
    )


def parse_amount(c: ColumnOrName) -> Column:
    """Keeps digits and dots, then reads the text as money rounded half up to 2 places.

    The sign and any decimal comma are lost on purpose (``-120.00`` is 120.00,
    ``1.234,56`` is 1.23).  An empty result, two dots, or 10^8 or more give null.
    """
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("decimal(10,2)")


def standardize_payment_method(c: ColumnOrName) -> Column:
    """Removes spaces, lower-cases, and maps to Insurance, Credit Card, Cash or Unknown."""
    folded = F.lower(F.replace(_col(c), F.lit(" "), F.lit("")))
    return map_categories(folded, PAYMENT_METHODS, PAYMENT_DEFAULT)


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def round_amount(c: ColumnOrName, scale: int = 2) -> Column:
    """Rounds half away from zero (``ROUND``, not banker's rounding)."""
    return F.round(_col(c), scale)


def date_to_timestamp(c: ColumnOrName) -> Column:
    """Widens a date to a timestamp without time zone at midnight."""
    return _col(c).cast("timestamp_ntz")


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_instant(text: str) -> Column:
    """The instant a ``yyyy-mm-dd[ hh:mm:ss]`` text names in UTC, whatever the session time zone."""
    moment = dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def shape_of(c: ColumnOrName) -> Column:
    """Writing shape of a value: digits become 9, letters become a, other characters stay."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"[0-9]", "9"), r"\p{L}", "a")


def checked(raw: ColumnOrName, cleaned: Column, name: str, strict: bool) -> Column:
    """In strict mode, fails the job when a non-null raw value cleans to null."""
    if not strict:
        return cleaned
    raw = _col(raw)
    message = F.concat(F.lit(f"cannot convert {name}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & cleaned.isNull(), F.raise_error(message)).otherwise(cleaned)


def fit_width(c: Column, width: int, name: str, strict: bool) -> Column:
    """Enforces a declared maximum length in characters: null in lenient mode, an error in strict mode."""
    too_long = F.length(c) > width
    if strict:
        message = F.concat(F.lit(f"value longer than {width} characters in {name}: '"), c, F.lit("'"))
        return F.when(too_long, F.raise_error(message)).otherwise(c)
    return F.when(too_long, F.lit(None).cast("string")).otherwise(c)
