"""Column expressions shared by every plan; all are built-in Spark functions."""

from tunestar.functions.columns import (  # re-exported for callers
    calendar_columns,
    epoch_ms_to_timestamp,
    file_day,
    is_valid_user_id,
    iso_week_year,
    ntz_diff_ms,
    strip_double_quotes,
    user_id_or_null,
    uuid_from_columns,
    year_or_null,
)

__all__ = [
    "calendar_columns",
    "epoch_ms_to_timestamp",
    "file_day",
    "is_valid_user_id",
    "iso_week_year",
    "ntz_diff_ms",
    "strip_double_quotes",
    "user_id_or_null",
    "uuid_from_columns",
    "year_or_null",
]
