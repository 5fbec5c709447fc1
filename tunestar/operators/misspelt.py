"""Find the catalog song that a misspelt title and artist probably mean.

Two edits can meet a title and its artist in three ways: the title is whole; the artist is whole
and so is one third of the title; or each has one edit and one whole half. Texts and songs that
agree in such a part are found with an equi-join, and only those pairs are measured exactly. A
part always holds some of the title, so a popular artist's plays don't meet all of the artist's songs.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.session import cut_lineage

MOST_EDITS = 2
_PIECES = MOST_EDITS + 1


@F.pandas_udf(T.StringType())
def _without_accents(texts: pd.Series) -> pd.Series:
    """Canonical decomposition without non-spacing marks."""
    return texts.map(lambda text: "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"),
                     na_action="ignore")


def mended(text: Column) -> Column:
    """A text as it was probably meant: encoding put right once, lower case, no accents or outer blanks."""
    narrow = text.rlike(r"^[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*\z")
    read_again = F.try_validate_utf8(F.encode(F.when(narrow, text), "ISO-8859-1").cast("string"))
    return F.trim(_without_accents(F.lower(F.coalesce(read_again, text))))


def _cut(length: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of a text; the last pieces take what is left over."""
    size, more = F.floor(length / _PIECES), length % _PIECES
    start, end = (size * n + F.greatest(F.lit(0), more - (_PIECES - n)) for n in (i, i + 1))
    return start, end - start


def _part(text: Column, start: Column, size: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), size.cast("int"))


def _thirds(texts: DataFrame, title: str, artist: str, places: list[tuple[int, int, int]]) -> DataFrame:
    """Digests of the whole artist and a third of the title, cut where each of ``places`` says."""
    place = F.array(*(F.struct(F.lit(longer).alias("_longer"), F.lit(i).alias("_piece"), F.lit(shift).alias("_shift"))
                      for longer, i, shift in places))
    own = F.char_length(title)
    placed = texts.select("*", F.inline(place)).withColumn("_length", own + F.col("_longer")).where("_length >= 0")
    start, size = _cut(F.col("_length"), F.col("_piece"))
    at, size = F.col("_at"), size.alias("_size")
    placed = placed.select("*", (start + F.col("_shift")).alias("_at"), size).where((at >= 0) & (at + F.col("_size") <= own))
    part = _part(F.col(title), at, F.col("_size"))
    return placed.select("_text", F.xxhash64(F.lit("third"), artist, "_piece", "_length", part).alias("_part"))


def _halves(text: str, spare: int) -> Column:
    """Both halves of a text; with ``spare`` 1 also those of texts that are one longer or shorter."""
    length = F.char_length(text)
    found = []
    for more in range(spare + 1):
        first, last = F.floor((length - spare) / 2) + more, F.floor((length + 1 - spare) / 2) + more
        found += [(0, _part(F.col(text), F.lit(0), first)), (1, _part(F.col(text), length - last, last))]
    return F.array(*(F.struct(F.lit(half).alias("half"), part.alias("part")) for half, part in found))


def _parts(texts: DataFrame, title: str, artist: str, places: list[tuple[int, int, int]], spare: int) -> DataFrame:
    """(_text, _part): digests of the parts by which texts and songs find each other."""
    halves = (texts.select("_text", artist, F.explode(_halves(title, spare)).alias("_half"))
              .select("_text", "_half", F.explode(_halves(artist, spare)).alias("_other")))
    return (texts.select("_text", F.xxhash64(F.lit("title"), title).alias("_part"))
            .unionByName(_thirds(texts, title, artist, places))
            .unionByName(halves.select("_text", F.xxhash64(F.lit("halves"), "_half", "_other").alias("_part"))))


def _places() -> list[tuple[int, int, int]]:
    """(extra length of the song's title, piece, shift): where a piece can lie after the edits before and behind it."""
    return [(longer, i, shift) for longer in range(-MOST_EDITS, MOST_EDITS + 1) for i in range(_PIECES)
            for shift in range(max(-i, -longer - (MOST_EDITS - i)), min(i, -longer + (MOST_EDITS - i)) + 1)]


def candidates(texts: DataFrame, songs: DataFrame) -> DataFrame:
    """(_text, _entry): digests of texts (_song, _artist) and songs (_title, _name) that may be within two edits."""
    index = _parts(songs.withColumn("_text", F.xxhash64("_title", "_name")), "_title", "_name", [(0, i, 0) for i in range(_PIECES)], 0)
    asked = _parts(texts.withColumn("_text", F.xxhash64("_song", "_artist")), "_song", "_artist", _places(), 1)
    return asked.join(index.withColumnRenamed("_text", "_entry"), "_part").select("_text", "_entry").distinct()


def match_misspelt(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist, song_id, edits, plays): the closest catalog song within two edits.

    ``plays`` holds song and artist as read, ``catalog`` title, name and song_id. Edits are
    counted between mended texts, over title and artist together; the smallest song_id wins ties.
    """
    asked = cut_lineage(
        plays.where("song IS NOT NULL AND artist IS NOT NULL").groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
        .withColumns({"_song": mended(F.col("song")), "_artist": mended(F.col("artist"))}), "asked-songs")
    # Songs that are equal when mended are one candidate.
    songs = cut_lineage(catalog.select(mended(F.col("title")).alias("_title"), mended(F.col("name")).alias("_name"), "song_id")
                        .groupBy("_title", "_name").agg(F.min("song_id").alias("song_id")), "known-songs")
    # Equal mended texts look the same parts up, so they are asked for once. Digests stand for texts
    # and songs until pairs are found; two texts with one digest only add pairs to measure.
    texts = cut_lineage(asked.select("_song", "_artist").distinct(), "asked-texts")
    edits = F.levenshtein("_song", "_title") + F.levenshtein("_artist", "_name")
    best = (candidates(texts, songs)
            .join(songs.withColumn("_entry", F.xxhash64("_title", "_name")), "_entry")
            .join(texts.withColumn("_text", F.xxhash64("_song", "_artist")), "_text")
            .withColumn("edits", edits).where(F.col("edits") <= MOST_EDITS)
            .groupBy("_song", "_artist").agg(F.min(F.struct("edits", "song_id")).alias("_best")))
    return asked.join(best, ["_song", "_artist"]).select("song", "artist", "_best.song_id", "_best.edits", "plays")
