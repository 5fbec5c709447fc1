"""Audit stored warehouse tables against the rules their specifications declare."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.schemas import TABLES

#: What values of a column must hold, besides the keys and references of ``schemas``.
VALUE_RULES = {
    "artists": {"latitude": "latitude BETWEEN -90 AND 90", "longitude": "longitude BETWEEN -180 AND 180"},
    "songs": {"duration": "duration > 0"},
    "users": {"gender": "length(gender) <= 1"},
}


def _text(df: DataFrame, column: str) -> Column:
    """A value as text; timestamps with six decimals, free of the session time zone."""
    text = F.col(column).cast("string")
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return text


def audit_warehouse(tables: Mapping[str, DataFrame], fact_id: str = "songplay_id") -> DataFrame:
    """(table_name, column_name, rule, value, rows) for every breach of a declared rule.

    Rules are not_null, unique, foreign_key and check; nulls break only the first. Values
    are counted before they meet their parents, so a frequent one costs a single row.
    ``fact_id`` names the key column of ``songplays``.
    """
    stored = lambda column: fact_id if column == "songplay_id" else column
    found = []
    for spec in TABLES:
        df = tables[spec.name]
        broken = [(stored(c), "not_null", F.col(stored(c)).isNull()) for c in spec.not_null]
        broken += [(c, "check", ~F.expr(rule)) for c, rule in VALUE_RULES.get(spec.name, {}).items()]
        counts = df.agg(*(F.count_if(test).alias(f"{i}") for i, (_, _, test) in enumerate(broken)))
        rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.lit("").alias("value"),
                                  F.col(f"{i}").alias("rows")) for i, (c, rule, _) in enumerate(broken)))
        found.append((spec.name, counts.select(F.inline(rows)).where("rows > 0")))

        def shared(column: str, rule: str, values: DataFrame) -> None:
            found.append((spec.name, values.select(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                                                   _text(df, column).alias("value"), "rows")))

        for key in (spec.primary_key, *spec.unique):
            column = stored(key[0])
            shared(column, "unique", _counted(df, column).where("rows > 1"))
        for column, parent, parent_column in spec.foreign_keys:
            keys = tables[parent].select(F.col(parent_column).alias(column)).distinct()
            shared(column, "foreign_key", _counted(df, column).join(keys, column, "left_anti"))
    return reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("table_name"), "*") for name, rows in found))


def _counted(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_REQUIRED = {"artists": ("artist_id", "name"), "songs": ("song_id", "title", "duration"), "users": ("user_id",),
             "time": ("start_time", "hour", "day", "week", "month", "year", "weekday"), "songplays": ("id", "start_time")}
_UNIQUE = {"artists": ("artist_id", "name"), "songs": ("song_id", "title"), "users": ("user_id",),
           "time": ("start_time",), "songplays": ("id",)}
_PARENTS = (("songs", "artist_id", "artists"), ("songplays", "start_time", "time"), ("songplays", "user_id", "users"),
            ("songplays", "song_id", "songs"), ("songplays", "artist_id", "artists"))
_OUTSIDE = (("artists", "latitude", "abs(latitude) > 90"), ("artists", "longitude", "abs(longitude) > 180"),
            ("songs", "duration", "duration <= 0"), ("users", "gender", "length(gender) > 1"))


def _sql_text(column: str) -> str:
    return "strftime(start_time, '%Y-%m-%d %H:%M:%S.%f')" if column == "start_time" else f"CAST({column} AS VARCHAR)"


AUDIT_WAREHOUSE_SQL = "\nUNION ALL ".join([
    *(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, '' AS value, count(*) AS rows "
      f"FROM stored_{t} WHERE {c} IS NULL HAVING count(*) > 0" for t, columns in _REQUIRED.items() for c in columns),
    *(f"SELECT '{t}', '{c}', 'check', '', count(*) FROM stored_{t} WHERE {test} HAVING count(*) > 0"
      for t, c, test in _OUTSIDE),
    *(f"SELECT '{t}', '{c}', 'unique', {_sql_text(c)}, count(*) FROM stored_{t} WHERE {c} IS NOT NULL "
      f"GROUP BY {c} HAVING count(*) > 1" for t, columns in _UNIQUE.items() for c in columns),
    *(f"SELECT '{t}', '{c}', 'foreign_key', {_sql_text(c)}, count(*) FROM stored_{t} WHERE {c} IS NOT NULL "
      f"AND {c} NOT IN (SELECT {c} FROM stored_{p} WHERE {c} IS NOT NULL) GROUP BY {c}" for t, c, p in _PARENTS),
])
