"""Column expressions shared by the queries; all are built-in Spark SQL."""

from friendlens.functions.columns import (
    EXPORT_EPOCH_SECONDS,
    EXPORT_INSTANT,
    NEVER_ACTIVE_DAYS,
    days_from_minutes,
    field,
    format_mean,
    hour_start,
    parse_age,
    parse_plain_id,
    report_line,
    space_joined,
    strip_carriage_return,
    visit_date,
    visit_epoch_seconds,
    visit_time,
    week_start,
)
