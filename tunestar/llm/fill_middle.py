"""Fill-in-the-middle training text: move the middle of a document behind its end.

A document of n units is cut at two places that follow from a hash of its id. The cut is
one regular expression built for the row: possessive groups take exactly so many units for
the prefix and the middle, and the rest is the suffix, so a single match finds all three
without backtracking. The replacement of that match puts them in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units a text can be cut into: regular expressions of one atom that match one unit each.
CHARACTER = "."
WORD = r"(?:\s*+\S++)"

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_ORDER = {PREFIX_FIRST: f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", SUFFIX_FIRST: f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
_BACK = {PREFIX_FIRST: (f"(?s)\\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\\z", "$1$3$2"),
         SUFFIX_FIRST: (f"(?s)\\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\\z", "$2$3$1")}

#: Counting lists every match, so a long text is counted in blocks of so many units.
_BLOCK = 1000


def count_units(text: Column, unit: str = CHARACTER) -> Column:
    """Number of units matched one after another from the start of a text that is not null."""
    block = f"{unit}{{{_BLOCK}}}+"
    tail = F.regexp_replace(text, f"(?s)\\A(?:{block})++", "")
    return (F.regexp_count(text, F.lit(f"(?s){block}")).cast("long") * _BLOCK
            + F.regexp_count(tail, F.lit(f"(?s){unit}")))


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, unit: str = CHARACTER, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, text, n, form, prefix_units, middle_units, output) of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``. Texts stay plain in ``plain_percent`` of cases, and always if they are empty
    or hold one of the three markers; their output is the text and their cuts are null. A
    null text counts as empty, a null id as an id without digits. Repeated rows give equal
    results; further columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, keep, order = _draws(F.col("doc_id"), seed)
    cut = documents.select("doc_id", text.alias("text"), count_units(text, unit).alias("n"), first.alias("_a"),
                           second.alias("_b"), keep.alias("_keep"), order.alias("_order"))
    a, b = F.col("_a") % (F.col("n") + 1), F.col("_b") % (F.col("n") + 1)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("_keep") % 100 >= 100 - plain_percent)
    form = (F.when(plain, PLAIN).when(F.col("_order") % 100 < suffix_first_percent, SUFFIX_FIRST)
            .otherwise(PREFIX_FIRST))
    placed = cut.select("doc_id", "text", "n", form.alias("form"), F.least(a, b).alias("_from"),
                        F.abs(a - b).alias("_units"))
    groups = F.format_string(f"(?s)\\A({unit}{{%d}}+)({unit}{{%d}}+)(.*+)\\z", "_from", "_units")
    moved = F.regexp_replace("text", groups, F.when(F.col("form") == SUFFIX_FIRST, _ORDER[SUFFIX_FIRST])
                             .otherwise(_ORDER[PREFIX_FIRST]))
    cuts = F.col("form") != PLAIN
    return placed.select("doc_id", "text", "n", "form", F.when(cuts, F.col("_from")).alias("prefix_units"),
                         F.when(cuts, F.col("_units")).alias("middle_units"),
                         F.when(cuts, moved).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    back = {name: F.regexp_replace(output, pattern, groups) for name, (pattern, groups) in _BACK.items()}
    return (F.when(form == PREFIX_FIRST, back[PREFIX_FIRST]).when(form == SUFFIX_FIRST, back[SUFFIX_FIRST])
            .otherwise(output))
