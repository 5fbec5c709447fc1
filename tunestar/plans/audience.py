"""Listeners over any period from small daily summaries, and plays with all their subtotals."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Estimates have a standard error of 1.04 / sqrt(2 ** SKETCH_BITS), here 0.8 %.
SKETCH_BITS = 14

_TOTALLED = ("month", "level", "artist_id")
_MARKS = ("all_months", "all_levels", "all_artists")


def daily_listener_sketches(plays: DataFrame) -> DataFrame:
    """(play_date, listeners): a sketch of each day's distinct listeners, at most 16 KB however many they are."""
    return (plays.groupBy(F.to_date("start_time").alias("play_date"))
            .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("listeners")))


def rolling_listeners(sketches: DataFrame, periods: Mapping[str, int]) -> DataFrame:
    """For each date with a sketch, the estimated listeners of the days that end with it.

    ``periods`` maps a column name to its number of days. A listener of several days counts once.
    """
    longest = max(periods.values())
    ahead = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(longest - 1)), lambda n: F.date_add("play_date", n)))
    spread = sketches.select("listeners", ahead.alias("age", "play_date"))
    totals = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("listeners")))).cast("double").alias(name)
              for name, days in periods.items()]
    return spread.join(sketches.select("play_date"), "play_date", "left_semi").groupBy("play_date").agg(*totals)


def plays_with_subtotals(songplays: DataFrame) -> DataFrame:
    """Plays, listeners and songs by month, level and artist, with every total over one, two or all of them.

    ``all_months``, ``all_levels`` and ``all_artists`` mark the columns a row totals over; a
    null without the mark is a value of its own. Plays are first counted per listener and
    song, so the eight kinds of total are made from far fewer rows than there are plays.
    Listeners and songs are told apart in steps of their own: together, each task would hold
    every pair of them three times for each kind of total.
    """
    counted = (songplays.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"), *_TOTALLED[1:], "user_id", "song_id")
               .agg(F.count(F.lit(1)).alias("n")))
    one = lambda column: F.col(column).isNotNull().cast("long")
    none = F.lit(0).cast("long")
    listeners = _totals_with(counted, "user_id").select(
        *_TOTALLED, *_MARKS, F.col("n").alias("plays"), one("user_id").alias("listeners"), none.alias("songs"))
    songs = _totals_with(counted, "song_id").select(
        *_TOTALLED, *_MARKS, none.alias("plays"), none.alias("listeners"), one("song_id").alias("songs"))
    return (listeners.unionByName(songs).groupBy(*_TOTALLED, *_MARKS)
            .agg(*(F.sum(c).alias(c) for c in ("plays", "listeners", "songs"))))


def _totals_with(counted: DataFrame, member: str) -> DataFrame:
    """Plays ``n`` of every distinct ``member`` in each total."""
    cells = counted.groupBy(*_TOTALLED, member).agg(F.sum("n").alias("n"))
    kinds = [[*kept, member] for size in range(len(_TOTALLED) + 1) for kept in combinations(_TOTALLED, size)]
    marks = [(F.grouping(c) == 1).alias(mark) for c, mark in zip(_TOTALLED, _MARKS)]
    return cells.groupingSets(kinds, *_TOTALLED, member).agg(*marks, F.sum("n").alias("n"))
