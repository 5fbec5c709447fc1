"""Search, packing and fill-in-the-middle against brute force and odd rows. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tunestar.llm import fill_middle, lexical_search, packing

SCHEMA = "doc_id long, text string, score string, rank string, part string, n string"
ODD = [None, "", " \n ", "a", "été 中文 \U0001F600 é", "...", "A<S>b", "a$1\\b(", "<|endoftext|> <|EndOfText|>", "x y z",
       "don't '' 's 12345 3rd a-b Σας ΑΣ ", "0x1f\x1c\x7f tab\tend\r\n"]


def _prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdé.9'", k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [*ODD, *(_prose(i, 30 * i) for i in range(40)), _prose(7, 210), _prose(7, 210), _prose(99, 60_000)]
    return [*enumerate(texts), (None, "a b c"), (3, "a")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z", "w") for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# ------------------------------------------------------------------ search


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _ranked(rows, items, top):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in rows]
    counts = [(doc_id, terms) for doc_id, terms in counts if terms]
    n_docs, n_terms = len(counts), sum(terms.total() for _, terms in counts)
    holding = Counter(term for _, terms in counts for term in terms)
    found = []
    for item_id, item in items.items():
        scored = []
        for doc_id, terms in counts:
            m = 10 + (90 * terms.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t in set(item) if t in terms)
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        found += [(item_id, i + 1, row[2], -row[0]) for i, row in enumerate(sorted(scored)[:top])]
    return found


@pytest.mark.parametrize("entries", [1, lexical_search.INDEX_ENTRIES])
def test_search_equals_brute_force(spark, documents, rows, entries):
    asked = [(1, "A b c é"), (2, _prose(7, 100)), (2, "中文"), (3, None), (4, "nowhere"), (5, "a"), (None, "B, B")]
    items = defaultdict(list)
    for item_id, text in asked:
        items[item_id] += _terms(text)
    found = lexical_search.search_documents(documents, spark.createDataFrame(asked, "item_id long, text string"), 10, entries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_ranked(rows, items, 10), key=repr)


def test_search_of_nothing(spark, documents, empty):
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.search_documents(empty, items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0


# ------------------------------------------------------------------ packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


def test_word_ids_equal_whole_text_ids(tokenizer):
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rnd = random.Random(1)
    alphabet = "abS'st123 .,-\t\n<|>_éÉß́̈ —İΣσªǅΩ中\U0001F600\x1c　½"
    texts = [*filter(None, ODD), *("".join(rnd.choices(alphabet, k=rnd.randint(1, 40))) for _ in range(20_000))]
    for text in texts:
        assert np.frombuffer(ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_word_memory_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "_WORDS_HELD", 10)
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for text in [_prose(i, 50) for i in range(10)]:
        assert np.frombuffer(ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(ids._words) < 100


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_keeps_every_token_once(documents, rows, tokenizer, capacity):
    pieces = packing.pack_documents(documents, capacity, slack=2 if capacity == 64 else 32).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
        whole[piece.doc_id, piece.doc_tokens].append((piece.start, piece.ids))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    want = Counter((doc_id, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
                   for doc_id, text in rows)
    repeated = {key for key, times in want.items() if times > 1}
    for (doc_id, tokens), found in whole.items():
        joined = b"".join(ids for _, ids in sorted(found))
        copies = [ids for key, ids in want if key == doc_id and len(ids) == 4 * tokens]
        assert joined == copies[0] * (2 if (doc_id, copies[0]) in repeated else 1)
    assert sum(piece.length for piece in pieces) == sum(len(ids) // 4 * times for (_, ids), times in want.items())
    assert sorted(sequences) == list(range(len(sequences)))
    left = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        left.append(capacity - end)
    assert sum(left) - max(left) <= 0.03 * capacity * len(left)


def test_packing_of_nothing(empty):
    assert packing.pack_documents(empty).count() == 0


def test_piece_lengths():
    for tokens in range(1, 5000):
        lengths = packing.piece_lengths(tokens)
        assert sum(lengths) == tokens and len(lengths) <= 7
        assert all(2048 - 2048 // n * n <= 64 for n in lengths)


# ------------------------------------------------------------------ fill in the middle


def _filled(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_filling_equals_brute_force_and_restores(documents, rows):
    filled = fill_middle.fill_in_middle(documents)
    found = filled.select("doc_id", "n", "form", "prefix_units", "middle_units", "output").collect()
    want = [_filled(*row) for row in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert {row[2] for row in want} == {"plain", "psm", "spm"}
    back = filled.select("text", fill_middle.restored(filled.output, filled.form).alias("back"))
    assert back.where("text <> back").count() == 0


def test_middle_filling_between_words(documents):
    filled = fill_middle.fill_in_middle(documents, unit=fill_middle.WORD)
    for row in filled.where("form <> 'plain'").collect():
        assert row.n == len(re.findall(r"[^ \t\n\x0b\f\r]+", row.text))
        middle = row.output.split("<M>")[1]
        assert len(middle.split()) == row.middle_units and not row.text.endswith(middle + "x")
    assert filled.select(fill_middle.restored(filled.output, filled.form).alias("back"), "text").where("back <> text").count() == 0


def test_middle_filling_of_nothing(empty):
    assert fill_middle.fill_in_middle(empty).count() == 0
