"""Column expressions shared by the jobs.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation. Calendar arithmetic works on epoch microseconds, so results do
not depend on the session time zone: every calendar part is in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Date and time text as delivered: date, 'T' or space, time, optional
# fraction, then an optional 'Z' or +hh:mm / -hh:mm offset.
_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
# A plain decimal number with optional sign: '2', '2.0', '-.5'.
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# Text values read as missing in delivered files.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN", "None"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating column with NaN turned into NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def parse_instant(c: str | Column) -> Column:
    """Text to a UTC instant.

    A trailing ``Z`` or offset is honoured and text without a zone is read as
    UTC, whatever the session time zone. Anything else, including impossible
    dates such as February 30, gives NULL.
    """
    s = col(c)
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_INSTANT_TEXT), zoned.try_cast("timestamp"))


def instant_text(ts: str | Column) -> Column:
    """An instant as text in UTC, in the form that ``parse_instant`` reads."""
    utc = F.to_utc_timestamp(col(ts), F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """UTC hour, day of month, month and year of an instant."""
    d = utc_date(ts)
    return {
        "txn_hour": utc_hour(ts),
        "txn_day": F.dayofmonth(d),
        "txn_month": F.month(d),
        "txn_year": F.year(d),
    }


def elapsed_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down (may be negative)."""
    diff = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(diff / MICROS_PER_DAY).cast("bigint")


def week_ending(ts: str | Column) -> Column:
    """The Sunday closing the Monday-to-Sunday UTC week of an instant."""
    return F.next_day(F.date_sub(utc_date(ts), 1), "Sun")


def decimal_number(c: str | Column) -> Column:
    """Text to double when, trimmed of spaces, it is a plain decimal number; else NULL."""
    s = F.trim(col(c).cast("string"))
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))


def debit_flag(amount: str | Column) -> Column:
    """1 for a strictly positive amount; zero, negative and missing give 0."""
    return F.when(col(amount) > 0, 1).otherwise(0)


def log_positive(c: str | Column) -> Column:
    """ln(1 + x) for x > 0, else NULL."""
    return F.when(col(c) > 0, F.log1p(col(c)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both are present; NULL for fewer than two such
    rows or a constant side, never a division error."""
    x, y = col(x), col(y)
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )


def corrected_skewness(c: str | Column) -> Column:
    """Bias-corrected sample skewness: NULL below 3 values, 0 for a constant."""
    c = col(c)
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    adjusted = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, None).when(F.min(c) == F.max(c), 0.0).otherwise(adjusted)


def corrected_kurtosis(c: str | Column) -> Column:
    """Bias-corrected excess kurtosis: NULL below 4 values, 0 for a constant."""
    c = col(c)
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    adjusted = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n < 4, None).when(F.min(c) == F.max(c), 0.0).otherwise(adjusted)
