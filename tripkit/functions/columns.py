"""Scalar column functions: type repair, money, keys, labels and durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and distance are stored as decimals with two places.
MONEY = "decimal(18,2)"

# Payment codes of the trip record layout and their descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_UNKNOWN = "EMPTY"

# Text layout of timestamps inside ride messages.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MESSAGE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_int(c) -> Column:
    """Nearest integer, halves away from zero; NULL, NaN or out of int range give NULL.

    Codes arrive as doubles after type repair; a plain cast would truncate.
    """
    return F.round(_col(c), 0).try_cast("int")


def as_money(c) -> Column:
    """Two-place decimal, rounded half up; NaN or overflow give NULL."""
    return _col(c).try_cast(MONEY)


def payment_description(code) -> Column:
    """Describe a (rounded) payment code; anything unlisted, NULL included, is EMPTY."""
    code = _col(code)
    expr = F.when(code.isNull(), F.lit(PAYMENT_UNKNOWN))
    for value, text in PAYMENT_TYPES.items():
        expr = expr.when(code == value, F.lit(text))
    return expr.otherwise(F.lit(PAYMENT_UNKNOWN))


def trip_key(*parts) -> Column:
    """Deterministic trip id from key parts (vendor or base, then pickup time).

    Each part is rendered canonically (timestamps with microseconds, NULL as an
    explicit marker) and the joined text is hashed, so equal keys give equal ids
    and distinct keys distinct ids.
    """
    rendered = []
    for p in parts:
        p = _col(p)
        rendered.append(F.coalesce(p.cast("string"), F.lit("\\N")))
    return F.md5(F.concat_ws("|", *rendered))


def canonical_time(c) -> Column:
    """Timestamp as fixed-width text with microseconds (for keys)."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def growth_pct(curr, prev) -> Column:
    """Year-on-year growth in percent, rounded half up to two places, exactly.

    ``(curr - prev) / prev * 100`` when ``prev > 0``, else NULL.  Both inputs
    are two-place decimals.  The ratio is computed on whole cents with exact
    integer division, so no intermediate rounding can move the last digit:
    ``round_half_up(|d| * 10000 / p) == floor((20000 * |d| + p) / (2 * p))``.
    """
    curr, prev = _col(curr), _col(prev)
    diff_cents = ((curr - prev) * 100).cast("decimal(38,0)")
    prev_cents = (prev * 100).cast("decimal(38,0)")
    numerator = (F.abs(diff_cents) * 20000 + prev_cents).cast("decimal(38,0)")
    denominator = (prev_cents * 2).cast("decimal(38,0)")
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(diff_cents < 0, -whole).otherwise(whole)
    value = (signed / F.lit(100)).cast("decimal(18,2)")
    return F.when(prev > 0, value)


def quarter_label(year, quarter) -> Column:
    """Label such as ``2020/Q1``."""
    return F.concat(_col(year).cast("string"), F.lit("/Q"), _col(quarter).cast("string"))


def duration_seconds(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero; may be negative."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def duration_hours(start, end) -> Column:
    """Difference of whole epoch seconds (fractions dropped) divided by 3600."""
    s = F.unix_seconds(_col(start).cast("timestamp"))
    e = F.unix_seconds(_col(end).cast("timestamp"))
    return (e - s) / F.lit(3600.0)


def month_start(c) -> Column:
    """First instant of the calendar month, as a timestamp without zone."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def calendar_month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [first instant, first instant of next month) for range filters.

    Range predicates on the raw timestamp push down to Parquet; ``year(ts) = y``
    would not.
    """
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def event_time_text_ok(text) -> Column:
    """True when the text has exactly the message layout ``yyyy-MM-dd HH:mm:ss``."""
    return F.coalesce(_col(text).rlike(MESSAGE_TIME_PATTERN), F.lit(False))


def parse_event_time(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text; anything else (fractions included) is NULL."""
    text = _col(text)
    return F.when(event_time_text_ok(text), F.try_to_timestamp(text, F.lit(MESSAGE_TIME_FORMAT)))


def format_seconds(c) -> Column:
    """Timestamp to message text, fractions dropped."""
    return F.date_format(_col(c), MESSAGE_TIME_FORMAT)


def fill_nan_null(c, default: float = 0.0) -> Column:
    """NULL or NaN become the default (a plain coalesce misses NaN)."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(default)).otherwise(c)
