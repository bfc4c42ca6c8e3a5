"""Typing and cleaning expressions for raw text columns.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Two conventions hold throughout:

* ``trim`` removes the space character (U+0020) only; tabs, newlines and other
  white space are kept and make a value fail its pattern.
* Patterns must match the whole text. Java's ``$`` also matches before a final
  newline, so every pattern is anchored with ``^`` and ``\\z``.

A value that matches its pattern but cannot be represented (a date such as
``2021-02-30``, a count beyond the bigint range, unreadable timestamp text)
stops the job with an error that names the column and the offending text,
whatever Spark's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns: unsigned integer, unsigned decimal, epoch seconds, dates.
UNSIGNED_INT = r"[0-9]+"
UNSIGNED_DECIMAL = r"[0-9]+(\.[0-9]+)?"
EPOCH_SECONDS = r"[0-9]{10}"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A datetime prefix: date, a space or T, then hh:mm:ss; anything may follow.
ISO_DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
# Timestamp text must start with a full date.
ISO_DATE_PREFIX = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Words read as booleans, compared after lower-casing.
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL for NULL input."""
    return c.rlike(f"^(?:{pattern})\\z")


def clear_null_markers(c: Column, lower: bool = True) -> Column:
    """Trim spaces and turn '' and 'null' into NULL.

    With ``lower`` the text is lower-cased first, so 'NULL' is a marker too.
    Without it the case is kept and only the exact text 'null' is a marker.
    """
    t = F.trim(c)
    if lower:
        t = F.lower(t)
    return F.nullif(F.nullif(t, F.lit("")), F.lit("null"))


def is_blank(c: Column) -> Column:
    """NULL, or '' or 'null' in any case once trimmed."""
    return c.isNull() | clear_null_markers(c).isNull()


def standardize_code(c: Column) -> Column:
    """Trim spaces and upper-case a code such as a country, status or state."""
    return F.upper(F.trim(c))


def _fail(column: str, kind: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{column}: cannot read as {kind}: '"), text, F.lit("'")))


def strict_cast(text: Column, kind: str, column: str) -> Column:
    """Cast text that is known to be well-formed; stop the job if it is not representable."""
    value = text.try_cast(kind)
    return F.when(text.isNull(), F.lit(None).cast(kind)).when(
        value.isNull(), _fail(column, kind, text)
    ).otherwise(value)


def parse_number(c: Column, pattern: str, kind: str, column: str) -> Column:
    """Text fully matching ``pattern`` cast to ``kind``; anything else NULL."""
    return F.when(full_match(c, pattern), strict_cast(c, kind, column))


def parse_boolean(c: Column) -> Column:
    """Lower-cased ``true/1/yes`` is true and ``false/0/no`` false; anything else NULL."""
    low = F.lower(c)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))


def parse_mixed_date(c: Column, column: str) -> Column:
    """A registration date given as epoch seconds, a datetime or a date.

    After trimming: blank or 'null' is NULL; ten digits are epoch seconds, taken
    as a UTC date; a datetime prefix gives its first ten characters (any offset
    is ignored); an exact ``YYYY-MM-DD`` is that date; anything else is NULL.
    """
    t = F.trim(c)
    return (
        F.when(c.isNull() | F.lower(t).isin("null", ""), F.lit(None).cast("date"))
        .when(
            full_match(t, EPOCH_SECONDS),
            F.date_from_unix_date(F.floor(t.cast("bigint") / F.lit(86_400)).cast("int")),
        )
        .when(t.rlike(ISO_DATETIME_PREFIX), strict_cast(F.substring(t, 1, 10), "date", column))
        .when(full_match(t, ISO_DATE), strict_cast(t, "date", column))
    )


def parse_instant(c: Column, column: str) -> Column:
    """Timestamp text read as an instant; text without an offset is UTC.

    Only ISO-style text that starts with a full date is accepted. Any other
    non-NULL text stops the job. Relies on a UTC session time zone, which
    ``ridemart.plans.build.Build`` sets.
    """
    value = c.try_cast("timestamp")
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(
        value.isNull() | ~c.rlike(ISO_DATE_PREFIX), _fail(column, "timestamp", c)
    ).otherwise(value)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def date_key(d: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def first_match(rules: list[tuple[Column, str]]) -> Column:
    """The value of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def surrogate_key(c: Column) -> Column:
    """Deterministic key: lower-case hex MD5 of the UTF-8 text."""
    return F.md5(c.cast("string"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double division that is NULL for a NULL or zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
