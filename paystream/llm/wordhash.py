"""64-bit hashes of words and of five-word shingles, computed on whole arrays.

Texts are joined into one byte array, so that one NumPy call handles all words
of many documents.  A word is a run of bytes other than space and the control
characters 9 to 13; A-Z count as a-z.  Its hash is a polynomial over its bytes
modulo 2**64, read off a running sum and then mixed, so it depends on the word
alone and not on its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

#: Bytes of text handled in one array pass.  Longer texts are cut between words.
BLOCK_BYTES = 1 << 20

_SPACES = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _letter_codes() -> np.ndarray:
    """One random odd 64-bit number per byte; upper-case letters share those of lower case."""
    codes = np.random.default_rng(20240517).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _letter_codes()
#: Bytes that belong to words: all but white space, or only letters (with every byte of non-ASCII characters).
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(_SPACES)] = False
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[ord("a") : ord("z") + 1] = IS_LETTER[ord("A") : ord("Z") + 1] = IS_LETTER[128:] = True


class _Powers:
    """Powers of the base and of its inverse, grown on demand and kept for later blocks."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 4096)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def block_words(data: bytes, of_word: np.ndarray = IS_WORD, stem: int = 0) -> tuple[np.ndarray, ...]:
    """(start, hash) of every word of one block; ``of_word`` says which bytes words consist of.

    With ``stem``, a third array has the hash of the first so many bytes of each word.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = of_word[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODES[raw] * up[:-1], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    if not stem:
        return starts, words
    return starts, words, mix((sums[np.minimum(starts + stem, ends)] - sums[starts]) * down[starts] + np.uint64(1))


def cut_text(text: bytes, ends: bytes = b"") -> Iterator[bytes]:
    """The text in pieces of about BLOCK_BYTES that end after one of the characters ``ends``, or else between words."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        end = max((text.rfind(c, at, at + BLOCK_BYTES) + 1 for c in ends), default=0)
        if not end:
            end = at + BLOCK_BYTES
            while end < len(text) and text[end] not in _SPACES:
                end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    hashes, counts = [], np.zeros(len(texts), dtype=np.int64)
    at = 0
    while at < len(texts):
        if len(texts[at]) > BLOCK_BYTES:
            parts = [block_words(part)[1] for part in cut_text(texts[at])]
            hashes += parts
            counts[at] = sum(map(len, parts))
            at += 1
            continue
        end, size = at, 0
        while end < len(texts) and size + len(texts[end]) <= BLOCK_BYTES:
            size += len(texts[end]) + 1
            end += 1
        starts, found = block_words(b" ".join(texts[at:end]))
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts[at:end]])
        counts[at:end] = np.diff(np.searchsorted(starts, bounds))
        hashes.append(found)
        at = end
    return (np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)), counts


def shingle_sets(texts: list[bytes], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        rolled = mix(rolled * np.uint64(3) + hashes[k : k + len(rolled)])
    at = 0
    for n in counts.tolist():
        if n >= words:
            yield np.unique(rolled[at : at + n - words + 1])
        elif n:
            value = np.array([n], dtype=np.uint64)
            for k in range(n):
                value = mix(value * np.uint64(5) + hashes[at + k : at + k + 1])
            yield value
        else:
            yield np.zeros(0, dtype=np.uint64)
        at += n
