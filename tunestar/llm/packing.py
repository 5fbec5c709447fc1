"""Pack tokenized documents into training sequences of a fixed capacity.

Harmonic packing: the piece lengths that fit a sequence exactly k times, but not k + 1
times, form class k, and every sequence of that class takes k pieces. No sequence is ever
searched for, so each task fills its own without knowing the others. A document longer
than the capacity is cut into full pieces. Where its rest would leave gaps in its class,
the largest reciprocal of the capacity below it is cut off first, which fits without a gap.

The few sequences that a task could not fill are emptied again. Their pieces are laid end
to end, across all tasks, and cut at every full sequence.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.llm.words import pieces_between_words
from tunestar.session import cut_lineage

CAPACITY = 2048
#: Tokens that a sequence of a class may leave empty.
SLACK = 32
END_ID = 1
VOCABULARY = "word_bpe_49k.json"

_ID_BYTES = 4
_WORDS_HELD = 800_000
_FLUSH_BYTES = 8 << 20
#: Places inside ASCII words at which the vocabulary always starts a new word.
_SEAM = re.compile(rb"(?<=[a-z])(?=[^a-z\s\x80-\xff])|(?<=[0-9])(?=[^\s\x80-\xff])")


class WordIds:
    """Token ids of a text for a vocabulary that ignores white space and the case of letters.

    Words are tokenized once and remembered, as most words of a text were seen before. The
    ids are those of tokenizing the whole text, as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._words: dict[bytes, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype="<u4").tobytes()
                for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of new words; those of letters alone share a call."""
        texts = {word: word.decode("utf-8", "replace") for word in new}
        words = {word: text for word, text in texts.items() if text.isalpha()}
        joined = self._encoded([" ".join(words.values())])[0]
        ends = (np.flatnonzero(self._ends_word[np.frombuffer(joined, "<u4")]) + 1) * _ID_BYTES
        if len(ends) != len(words):  # the vocabulary knows other letters
            words, ends = {}, ends[:0]
        self._words.update((word, joined[start:end]) for word, start, end
                           in zip(words, [0, *ends.tolist()], ends.tolist()))
        others = [word for word in new if word not in words]
        self._words.update(zip(others, self._encoded([texts[word] for word in others])))

    def __call__(self, text: str | None) -> bytes:
        data = (text or "").encode("utf-8", "replace")
        if b"<|" in data:  # perhaps a special token, whose name has a case
            return self._encoded([text])[0]
        found = []
        for piece in pieces_between_words(data.lower()):
            if len(self._words) > _WORDS_HELD:
                self._words.clear()
            words = _SEAM.sub(b" ", piece).split()
            new = [word for word in set(words) if word not in self._words]
            if new:
                self._learn(new)
            found += map(self._words.__getitem__, words)
        return b"".join(found)


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def piece_lengths(tokens: int, capacity: int = CAPACITY, slack: int = SLACK) -> list[int]:
    """Lengths to cut a document into, so that each piece fills its class with little left over."""
    full, rest = divmod(tokens, capacity)
    lengths = [capacity] * full
    while rest:
        fits = capacity // rest
        length = rest if capacity - fits * rest <= slack else capacity // (fits + 1)
        lengths.append(length)
        rest -= length
    return lengths


def _piece_schema(documents: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), *(
        T.StructField(name, kind) for name, kind in (
            ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
            ("part", T.IntegerType()), ("bin", T.LongType()), ("offset", T.LongType())))])


def _filled(documents: DataFrame, capacity: int, slack: int, end_id: int, vocabulary: str | None) -> DataFrame:
    """Pieces with their sequence (``bin``) inside their task (``part``), or null where it was not filled.

    ``offset`` counts from the start of the sequence, or of the task's unfilled pieces.
    """
    schema = _piece_schema(documents)
    id_type = documents.select("doc_id").limit(0).toArrow().schema.field(0).type
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    end = end_id.to_bytes(_ID_BYTES, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        encode = _word_ids(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        waiting: dict[int, list[tuple]] = {}
        ready: list[tuple] = []
        filled = held = 0

        def close(pieces: list[tuple], sequence: int | None) -> None:
            offset = 0
            for piece in pieces:
                ready.append((*piece, part, sequence, offset))
                offset += piece[2]

        def batch() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*ready), types)],
                                              names=schema.names)
            ready.clear()
            return rows

        for documents_read in batches:
            for doc_id, text in zip(documents_read.column(0), documents_read.column(1)):
                ids = encode(text.as_py()) + end
                tokens, start = len(ids) // _ID_BYTES, 0
                for length in piece_lengths(tokens, capacity, slack):
                    fits = capacity // length
                    pieces = waiting.setdefault(fits, [])
                    pieces.append((doc_id.as_py(), start, length,
                                   ids[start * _ID_BYTES:(start + length) * _ID_BYTES], tokens))
                    if len(pieces) == fits:
                        close(waiting.pop(fits), filled)
                        filled += 1
                    start += length
                held += len(ids)
                if held > _FLUSH_BYTES and ready:
                    yield batch()
                    held = 0
        close([piece for pieces in waiting.values() for piece in pieces], None)
        if ready:
            yield batch()

    return documents.select("doc_id", "text").mapInArrow(fill, schema)


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, slack: int = SLACK, end_id: int = END_ID,
                   vocabulary: str | None = None) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): pieces of documents in sequences.

    A document's tokens are those of its whole text and ``end_id``. A piece holds the
    ``length`` tokens from ``start`` on, as little-endian unsigned 32-bit numbers in ``ids``,
    at ``offset`` of its sequence. Sequences hold at most ``capacity`` tokens; all but the last
    leave at most a few more than ``slack`` empty.

    ``vocabulary`` is the path of a ``tokenizers`` file on every worker, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names there. A null or empty text
    has the end token alone, repeated rows are packed each, further columns are ignored, and
    an empty table gives an empty result.
    """
    pieces = cut_lineage(_filled(documents, capacity, slack, end_id, vocabulary), "packed")
    parts = pieces.groupBy("part").agg(F.coalesce(F.max("bin") + 1, F.lit(0)).alias("bins"),
                                       F.sum(F.when(F.col("bin").isNull(), F.col("length")).otherwise(0)).alias("loose"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("bins").over(before), F.lit(0)).alias("_bins"),
                           F.coalesce(F.sum("loose").over(before), F.lit(0)).alias("_loose"),
                           F.sum("bins").over(Window.partitionBy()).alias("_all_bins"))
    # One row per task, so small enough to send to every executor.
    placed = pieces.join(F.broadcast(offsets), "part")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    full = placed.where("bin IS NOT NULL").withColumn("sequence_id", F.col("_bins") + F.col("bin")).select(*names)

    first = F.col("_loose") + F.col("offset")
    loose = (placed.where("bin IS NULL").withColumn("_first", first)
             .withColumn("_sequence", F.explode(F.sequence(F.floor(F.col("_first") / capacity),
                                                           F.floor((F.col("_first") + F.col("length") - 1) / capacity))))
             .withColumn("_from", F.greatest(F.col("_first"), F.col("_sequence") * capacity))
             .withColumn("_length", F.least(F.col("_first") + F.col("length"), (F.col("_sequence") + 1) * capacity)
                         - F.col("_from"))
             .withColumn("_skip", F.col("_from") - F.col("_first")))
    return full.unionByName(loose.select(
        "doc_id", (F.col("start") + F.col("_skip")).alias("start"), F.col("_length").alias("length"),
        F.substring("ids", (F.col("_skip") * _ID_BYTES + 1).cast("int"), (F.col("_length") * _ID_BYTES).cast("int")).alias("ids"),
        "doc_tokens", (F.col("_all_bins") + F.col("_sequence")).alias("sequence_id"),
        (F.col("_from") - F.col("_sequence") * capacity).alias("offset")))
