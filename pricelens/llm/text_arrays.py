"""Words and shingles of many texts at once, as numpy arrays.

A batch of texts is joined into one UTF-8 buffer.  Word borders, word hashes
and shingle hashes are then computed for the whole buffer with array
operations, so the cost per word is a few machine instructions instead of a
Python object.  Words are runs of characters other than space and the controls
9 to 13, which are single bytes in UTF-8.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator

import numpy as np

#: Texts worked on together.  The arrays for them take some 50 times as much and should fit in a processor's cache.
CHUNK_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits; words in the linguistic sense stand between these.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_KINDS = np.array([ord("a" if b > 127 or chr(b).islower() else "A" if chr(b).isupper() else "0" if chr(b).isdigit()
                       else chr(b)) for b in range(256)], np.uint8)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        return Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = Powers()


class WordBatch:
    """Word borders of a few texts held in one byte buffer.

    ``starts`` and ``ends`` are byte offsets of the words, ``doc`` the position
    of each word's text in the batch, and ``first`` (length texts + 1) the index
    of the first word of each text.
    """

    def __init__(self, texts: list[bytes], separators: np.ndarray = _SPACE) -> None:
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        self.separators = separators
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = np.concatenate(([0], np.cumsum(lengths + 1))) + 1
        self._find_words()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)

    def _find_words(self) -> None:
        space = self.separators[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self._sums: np.ndarray | None = None

    def shapes(self) -> WordBatch:
        """The same words spelled by kind of character, with runs of one kind as one letter.

        Lower-case and non-ASCII letters read a, capitals A and digits 0; other
        characters stand for themselves.
        """
        kinds = _KINDS[self.data]
        same = copy.copy(self)
        same.data = kinds[np.append(True, (kinds[1:] != kinds[:-1]) | self.separators[kinds[1:]])]
        same._find_words()
        return same

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
        up, down = _POWERS.upto(len(self.data) + 1)
        if self._sums is None:
            terms = _BYTE_VALUES[self.data]
            terms *= up[:len(terms)]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hash(self.starts, self.ends)


def chunks(texts: Iterable[str | None], lower_ascii: bool = False, lower: bool = False,
           separators: np.ndarray = _SPACE, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, WordBatch]]:
    """(position of its first text, WordBatch) for runs of texts of about ``most_bytes``.

    A longer text makes a batch of its own.  Null counts as empty.
    """
    held: list[bytes] = []
    size = at = 0
    for text in texts:
        text = text or ""
        data = (text.lower() if lower else text).encode("utf-8", "replace")
        data = data.lower() if lower_ascii else data
        if held and size + len(data) > most_bytes:
            yield at, WordBatch(held, separators)
            at, held, size = at + len(held), [], 0
        held.append(data)
        size += len(data)
    if held:
        yield at, WordBatch(held, separators)


def shingles(batch: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of a batch's texts, one text after another, and how many each has.

    A text with fewer than ``width`` words has one shingle, its whole sequence
    of words; one without words has none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    words = batch.word_hashes()
    rolled = np.zeros(len(words), np.uint64)
    full = max(0, len(words) - width + 1)
    for k in range(width):
        rolled[:full] = rolled[:full] * step + words[k:k + full]
    for doc in np.flatnonzero((batch.counts > 0) & (batch.counts < width)).tolist():
        first, count = batch.first[doc], batch.counts[doc]
        whole = np.full(1, count, np.uint64)
        for k in range(first, first + count):
            whole = whole * step + words[k]
        rolled[first] = whole[0]
    counts = np.where(batch.counts, np.maximum(1, batch.counts - width + 1), 0)
    within = np.arange(len(words)) - np.repeat(batch.first[:-1], batch.counts)
    return mix(rolled[within < np.repeat(counts, batch.counts)]).view(np.int64), counts


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles; only A-Z is lower-cased."""
    for _, batch in chunks(texts, lower_ascii=True):
        values, counts = shingles(batch, width)
        upto = np.cumsum(counts).tolist()
        for begin, end in zip([0, *upto], upto):
            yield np.unique(values[begin:end])
