"""Find licence notices in documents.

Sentences of every text are normalised and compared with licence templates by the Dice
coefficient over word bigrams. A sentence much shorter or longer than a template cannot
reach the threshold, so its size alone rules out most templates before any comparison.
Licences of one family differ by a word or a number, which hardly changes the coefficient.
Each has templates of its own, and a match must hold the phrase that names it.

Whole licence texts, their standard notices and the same sentences are also compared with
every run of as many words in a text, across sentences and lines. Only texts that hold
enough bigrams of a template to reach the threshold anywhere are searched for it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_DICE = 0.75


class Template(NamedTuple):
    """A licence's words, and the phrase in them that no sibling of the licence has."""

    license: str
    text: str
    phrase: str


#: What notices call a licence. Siblings differ by a word or a number, which a match must hold.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MIT": ("the MIT License",), "BSD": ("the BSD License",), "ISC": ("the ISC License",),
    "GPL": ("the GNU General Public License", "the GPL License"),
    "GPL-2.0": ("the GNU General Public License, version 2",), "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL": ("the GNU Lesser General Public License", "the LGPL License"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",), "AGPL": ("the GNU Affero General Public License",),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"),
} | {
    f"CC-{code}-{version}": (f"CC {code} {version}", f"a Creative Commons {words} {version} {scope} License")
    for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("3.0", "International"), ("4.0", "International"))
    for code, words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}
#: How notices say so.
SENTENCES = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This library is licensed under {}.",
             "This project is licensed under {}.", "This project is licensed under the terms of {}.")
#: Telling sentences without such a form.
NOTICES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
             "except in compliance with the License.", "Apache License, Version 2.0"),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction.",
             "deal in the Software without restriction"),
    Template("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met.", "source and binary forms"),
    Template("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation.", "GNU General Public License"),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             "Mozilla Public License, v. 2.0"),
    Template("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work.",
             "waived all copyright"),
)
TEMPLATES = NOTICES + tuple(Template(name, sentence.format(called), called.removeprefix("the ").removeprefix("a "))
                            for name, names in NAMES.items() for called in names for sentence in SENTENCES)

#: What tells a whole licence text, or the notice its authors ask for, from its siblings.
TEXT_PHRASES = {
    "Apache-2.0": "Version 2.0", "BSD": "source and binary forms", "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0",
    "CC0-1.0": "Affirmer", "GPL-2.0": "version 2", "GPL-3.0": "version 3", "LGPL-2.1": "version 2.1", "LGPL-3.0": "version 3",
    "MIT": "deal in the Software without restriction", "MPL-2.0": "Mozilla Public License",
}


def _whole_texts(folder: Traversable) -> Iterator[Template]:
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.is_dir():
            yield from _whole_texts(entry)
        elif entry.name.endswith(".txt"):
            name = entry.name.removesuffix(".txt")
            yield Template(name, entry.read_text(encoding="utf-8"), TEXT_PHRASES[name])


#: Whole licence texts, and the notices that their authors ask to put into source files.
TEXTS = tuple(_whole_texts(resources.files("tunestar.llm") / "license_texts"))


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; none for fewer than two words."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))


def _once(value: Column) -> Column:
    """The value itself, computed once: without this Spark repeats it for every later use."""
    return F.explode(F.array(value))


def _constant(rows: list[dict], fields: str) -> Column:
    """An array of structs as one constant, which Spark plans much faster than an expression for each value."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def template_bigrams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return list(dict.fromkeys(" ".join(pair) for pair in zip(words, words[1:])))


def naming(text: Column, templates: tuple[Template, ...]) -> Column:
    """Whether a text has a word of some template's phrase, without which it can't match any."""
    words = {max(re.findall(r"\w+", t.phrase.lower()), key=len) for t in templates}
    return F.lower(text).rlike(rf"\b({'|'.join(sorted(words))})\b")


def _hashed_bigrams(text: Column) -> Column:
    """A number for every pair of neighbouring words, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    # The outer transform names the words, so that they are cut once.
    return F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, pairs(w)), F.slice(w, 2, pairs(w)), lambda a, b: F.xxhash64(a, b)))[0]


def find_passages(documents: DataFrame, templates: tuple[Template, ...], least_dice: float) -> DataFrame:
    """(doc_id, license, dice, notices): runs of words as long as a template and similar to it.

    A passage does not count when a more similar one covers most of its words.
    """
    known = (documents.sparkSession.range(1)
             .select(F.posexplode(_constant([t._asdict() for t in templates], "license: string, text: string, phrase: string")))
             .select(F.col("pos").alias("template"), "col.license", _once(_hashed_bigrams(F.col("col.text"))).alias("own"),
                     F.col("col.phrase").alias("phrase"))
             .select("template", "license", F.size("own").alias("length"), _once(F.array_distinct("own")).alias("own"),
                     _hashed_bigrams(F.col("phrase")).alias("phrase")))
    named = F.forall("phrase", lambda pair: F.array_contains("bigrams", pair))
    least = F.size("own") * (least_dice / (2 - least_dice))
    held = (documents.where(naming(F.col("text"), templates))
            .select("doc_id", F.monotonically_increasing_id().alias("row"), _once(_hashed_bigrams(F.col("text"))).alias("bigrams"))
            .join(F.broadcast(known), (F.size("bigrams") >= least) & named & (F.size(F.array_intersect("bigrams", "own")) >= least)))

    # A bigram counts once in a run of words: for the starts after its last occurrence before.
    key = ["row", "template"]
    last = F.lag("pos", 1, -1).over(Window.partitionBy(*key, "bigram").orderBy("pos"))
    fixed = ["doc_id", "license", "length", "size"]
    placed = (held.select(*key, "doc_id", "license", "length", F.size("own").alias("size"), F.posexplode("bigrams").alias("pos", "bigram"))
              .join(F.broadcast(known.select("template", F.explode("own").alias("bigram"), F.lit(1).alias("shared"))),
                    ["template", "bigram"], "left")
              .repartition(*key).withColumn("first", F.greatest(last + 1, F.col("pos") - F.col("length") + 1, F.lit(0))))
    turns = placed.select(*key, *fixed, F.coalesce("shared", F.lit(0)).alias("shared"), F.explode(F.array(
        F.struct(F.col("first").alias("start"), F.lit(1).alias("step")),
        F.struct((F.col("pos") + 1).alias("start"), F.lit(-1).alias("step")))).alias("turn"))
    upto = Window.partitionBy(*key).orderBy("start")
    runs = (turns.groupBy(*key, *fixed, F.col("turn.start").alias("start"))
            .agg(F.sum("turn.step").alias("all"), F.sum(F.col("turn.step") * F.col("shared")).alias("shared"))
            .withColumn("dice", 2.0 * F.sum("shared").over(upto) / (F.sum("all").over(upto) + F.col("size")))
            .where(F.col("dice") >= least_dice))

    apart = (F.col("start") - F.lag("start").over(upto) >= F.col("length") / 2).cast("int")
    passages = (runs.withColumn("passage", F.sum(F.coalesce(apart, F.lit(0))).over(upto))
                .groupBy(*key, "doc_id", "license", "length", "passage")
                .agg(F.max("dice").alias("dice"), F.max_by("start", F.struct("dice", -F.col("start"))).alias("start"),
                     # Copies without a gap are one passage of several lengths.
                     (1 + F.floor((F.max("start") - F.min("start")) / F.col("length"))).alias("notices"))
                .withColumn("end", F.col("start") + F.col("length") * F.col("notices"))
                .select("row", "doc_id", F.struct((-F.col("dice")).alias("dice"), (-F.col("length")).alias("shorter"), "license",
                                                   "template", "start", "end", "notices").alias("found"))
                .groupBy("row", "doc_id").agg(F.collect_list("found").alias("found")))
    covers = lambda b, a: F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"]) > (a["end"] - a["start"]) / 2
    best = passages.select("doc_id", _once(F.filter("found", lambda a: ~F.exists("found", lambda b: (b < a) & covers(b, a)))).alias("found"))
    # A sentence of a longer passage of the same licence is no further notice.
    part = F.exists("found", lambda b: (b["license"] == F.col("best.license")) & covers(b, F.col("best"))
                    & (b["end"] - b["start"] > F.col("best.end") - F.col("best.start")))
    return (best.select("doc_id", "found", F.explode("found").alias("best")).groupBy("doc_id", "best.license")
            .agg(F.max(-F.col("best.dice")).alias("dice"), F.sum(F.when(part, 0).otherwise(F.col("best.notices"))).alias("notices")))


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least_dice: float = LEAST_DICE,
                  texts: tuple[Template, ...] = TEXTS) -> DataFrame:
    """(doc_id, license, dice, notices) for every document and licence it names.

    ``dice`` is the best similarity of its sentences with a template of the licence, or of
    its passages with a template or a whole text; ``notices`` is the number of sentences or
    of passages that reach ``least_dice``, whichever is greater. Nothing matches a template
    without its phrase, so a licence that only resembles a known one is not reported. A
    sentence counts for its most similar template, ties going to the first by name. Null and
    empty texts name none; rows that share a doc_id, or have none, count as one document;
    further columns are ignored; an empty table gives an empty result.
    """
    sentence = F.explode(F.split("text", r"\n|(?<=[.!?;:])\s+")).alias("sentence")
    bigrams = (documents.where(naming(F.col("text"), templates)).select("doc_id", sentence)
               .where(naming(F.col("sentence"), templates))
               .select("doc_id", _once(_words(F.col("sentence"))).alias("words"))
               .select("doc_id", _once(_bigrams(F.col("words"))).alias("bigrams")))
    known = _constant([{"license": t.license, "bigrams": template_bigrams(t.text), "phrase": template_bigrams(t.phrase)}
                       for t in templates], "license: string, bigrams: array<string>, phrase: array<string>")
    least = least_dice / (2 - least_dice)
    fitting = F.filter(known, lambda t: F.size("bigrams").between(F.size(t["bigrams"]) * least, F.size(t["bigrams"]) / least)
                       & (F.size(F.array_except(t["phrase"], "bigrams")) == 0))
    scores = F.transform(fitting, lambda t: F.struct(
        (-2.0 * F.size(F.array_intersect("bigrams", t["bigrams"])) / (F.size("bigrams") + F.size(t["bigrams"]))).alias("dice"),
        t["license"].alias("license")))
    best = bigrams.select("doc_id", _once(F.array_min(scores)).alias("best"))
    sentences = (best.where(-F.col("best.dice") >= least_dice).groupBy("doc_id", F.col("best.license").alias("license"))
                 .agg(F.max(-F.col("best.dice")).alias("dice"), F.count(F.lit(1)).alias("notices")))
    return (sentences.unionByName(find_passages(documents, (*templates, *texts), least_dice)).groupBy("doc_id", "license")
            .agg(F.max("dice").alias("dice"), F.max("notices").alias("notices")))
