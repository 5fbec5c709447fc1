"""Word and shingle hashes of whole texts, computed on byte arrays.

A word is a maximal run of characters other than space and the ASCII controls
0x09-0x0D; only A-Z are lower-cased. Equal words have equal 64-bit hashes in every
process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 18

_GAPS = bytes(c not in b"\t\n\v\f\r " for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        steps = max(size, PIECE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            row = np.full(steps, base, dtype=np.uint64)
            row[0] = 1
            tables.append(np.cumprod(row, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def pieces_between_words(data: bytes) -> Iterator[bytes]:
    """The text in pieces that end between words, so working memory stays bounded."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(data) and _GAPS[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order; empty for null or blank text."""
    found = []
    for piece in pieces_between_words((text or "").encode("utf-8", "surrogatepass").lower()):
        inside = np.frombuffer(b"\0" + piece.translate(_GAPS) + b"\0", dtype=np.uint8)
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        if len(turns):
            starts, ends = turns[::2], turns[1::2]
            up, down = _power_tables(len(piece))
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(np.frombuffer(piece, dtype=np.uint8) * up[:len(piece)], out=sums[1:])
            found.append(mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words, in order; empty when there are fewer words."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    return mixed(total)


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text is one shingle, a blank one none."""
    words = word_hashes(text)
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words
