"""Scalar column functions.

Every function returns a ``Column`` made of built-in expressions, so the plans
stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a zoneless UTC wall-clock timestamp.

    Adding milliseconds to a zoneless epoch never consults the session time
    zone, unlike ``timestamp_millis`` followed by a cast.
    """
    return F.timestamp_add("MILLISECOND", F.col(ms) if isinstance(ms, str) else ms, _epoch())


def calendar_columns(start_time: Column | str) -> list[Column]:
    """hour, day, week (ISO 8601), month, year (calendar) and weekday (Monday 0)."""
    st = F.col(start_time) if isinstance(start_time, str) else start_time
    return [
        F.hour(st).cast("int").alias("hour"),
        F.dayofmonth(st).cast("int").alias("day"),
        F.weekofyear(st).cast("int").alias("week"),
        F.month(st).cast("int").alias("month"),
        F.year(st).cast("int").alias("year"),
        F.weekday(st).cast("int").alias("weekday"),
    ]


def iso_week_year(ts: Column | str) -> Column:
    """The ISO 8601 week-numbering year (2018-12-31 belongs to 2019)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_part(F.lit("YEAROFWEEK"), col).cast("int")


def is_valid_user_id(text: Column | str) -> Column:
    """True when the text is ASCII digits only and fits a signed 64-bit integer."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.rlike(r"^[0-9]+\z") & col.try_cast("bigint").isNotNull(), F.lit(False))


def user_id_or_null(text: Column | str) -> Column:
    """The user id as a long, or null (never an error) when it is not valid."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(is_valid_user_id(col), col.try_cast("bigint"))


def strip_double_quotes(text: Column | str) -> Column:
    """Remove every double quote, inner ones included; null stays null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.replace(col, F.lit('"'), F.lit(""))


def year_or_null(year: Column | str) -> Column:
    """Release year as an int, with the raw marker 0 (unknown) turned into null."""
    col = F.col(year) if isinstance(year, str) else year
    return F.nullif(col, F.lit(0)).cast("int")


def uuid_from_columns(*cols: Column) -> Column:
    """A repeatable id in 8-4-4-4-12 lower-case hex form.

    The MD5 of the JSON text of the named columns: the JSON form keeps column
    boundaries and nulls unambiguous, and the value depends only on the inputs,
    never on partitioning, run or session.
    """
    h = F.md5(F.to_json(F.struct(*cols)))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def file_day(path: Column | str) -> Column:
    """The date in a day-file name such as ``log_data/2019/01/2019-01-07-events.json``."""
    col = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def ntz_diff_ms(end: Column | str, start: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end`` (zoneless timestamps), never zone-dependent.

    Subtracting two zoneless timestamps gives an exact day-time interval;
    ``timestamp_diff`` on zoneless values would follow the session time zone's
    daylight-saving shifts.
    """
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.round((e - s).cast("decimal(28,6)") * 1000).cast("long")
