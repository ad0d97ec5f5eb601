"""Column expressions shared by the models, reports and stream jobs.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``,
so it runs inside Spark's generated code; none of them is a Python UDF.
"""

from tripkit.functions.columns import (
    MONEY,
    as_money,
    calendar_month_bounds,
    duration_hours,
    duration_seconds,
    event_time_text_ok,
    fill_nan_null,
    format_seconds,
    growth_pct,
    month_start,
    parse_event_time,
    payment_description,
    quarter_label,
    round_to_int,
    trip_key,
)

__all__ = [
    "MONEY",
    "as_money",
    "calendar_month_bounds",
    "duration_hours",
    "duration_seconds",
    "event_time_text_ok",
    "fill_nan_null",
    "format_seconds",
    "growth_pct",
    "month_start",
    "parse_event_time",
    "payment_description",
    "quarter_label",
    "round_to_int",
    "trip_key",
]
