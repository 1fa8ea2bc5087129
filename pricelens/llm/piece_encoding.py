"""Encoding texts as SentencePiece pieces with seeded merge-dropout, and decoding them.

A merge-type model starts from single characters and merges neighbours, best
score first and then leftmost, as long as the result is a piece of its
vocabulary.  With dropout, a merge that comes up is skipped with a given
probability, so a model trained on the pieces sees words split in many ways.
Whether it is skipped follows from a hash of the seed, the document, the word's
place in it, and the merge: the same table and seed always give the same pieces.

All words of a few texts are merged side by side, one merge for each per step.
Pieces stand in one flat array at the position of their first character, and
each word's agenda is a row of a matrix.  Very long words have a heap instead.

Encoding is lossless.  Characters that the vocabulary lacks become bytes, and so
does the mark that stands for a space, where a text has it itself.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from pricelens.llm.text_arrays import mix

SPACE = "▁"
#: Words are merged together with others of about their length; longer ones than the last have a heap.
_LENGTHS = (4, 6, 8, 10, 12, 16, 24, 48, 128)
_CHUNK_CHARS = 300_000
#: An agenda entry is score rank, place in the word and piece, in one number.
_RANK, _PLACE = 40, 24
_NONE = np.iinfo(np.int64).max


class PieceEncoder:
    """The merges of a SentencePiece model, given as the content of its file."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(len(known))
        if not known.is_byte(known.piece_to_id("<0x00>")):
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        self.bytes = np.array([known.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        pieces = {known.id_to_piece(i): i for i in ids
                  if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i))}
        self.space = pieces[SPACE]
        self.chars = np.full(0x110000, -1, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1 and piece != SPACE:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")] = self.space
        _, ranks = np.unique([-known.get_score(i) for i in ids], return_inverse=True)
        merges = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left << _PLACE | right] = int(ranks[i]) << _RANK | i
        self._merge_table = merges
        # The same as arrays: a pair lies at the slot of its hash, or at the next free one.
        self._slot_bits = int(4 * len(merges) + 2).bit_length()
        self._pairs = np.full(1 << self._slot_bits, -1)
        self._merges = np.full(1 << self._slot_bits, _NONE)
        pairs = np.array([*merges], np.int64)
        for pair, slot in zip(merges, self._slots(pairs).tolist()):
            while self._pairs[slot] >= 0:
                slot = (slot + 1) % len(self._pairs)
            self._pairs[slot], self._merges[slot] = pair, merges[pair]

    def __reduce__(self) -> tuple:
        return PieceEncoder, (self.model,)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        hashes = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _merge_of(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Agenda entries for the merges of ``left`` and ``right``, at ``place`` in their words."""
        pair = left.astype(np.int64) << _PLACE | right
        slot = self._slots(pair)
        there = self._pairs[slot]
        other = np.flatnonzero((there != pair) & (there >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self._pairs)
            there = self._pairs[slot[other]]
            other = other[(there != pair[other]) & (there >= 0)]
        entry = self._merges[slot]
        return np.where(entry == _NONE, entry, entry | place << _PLACE)

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The single characters of ``texts`` as pieces, and where each text begins.

        As the model expects, a text that isn't empty gets a space in front.
        """
        spaced = [" " + t if t else "" for t in texts]
        joined = "".join(spaced)
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        data = np.frombuffer(joined.encode("utf-8", "replace"), np.uint8)
        pieces, lead = self.bytes[data], (data & 0xC0) != 0x80
        found = self.chars[points]
        known = found >= 0
        pieces[np.flatnonzero(lead)[known]] = found[known]
        used = lead | ~known[np.cumsum(lead) - 1] if len(data) else lead
        chars = np.cumsum([0, *map(len, spaced)])
        first = np.append(np.flatnonzero(lead), len(data))[chars]
        return pieces[used], np.append(0, np.cumsum(used))[first]

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """(pieces of all texts, where each text's begin and the last's end); ``keys`` seeds each text's dropout."""
        ids, begins = self.symbols(texts)
        if not len(ids):
            return ids, begins
        # No merge spans a byte piece, or a space after anything else: what lies between is a word.
        alone, space = np.isin(ids, self.bytes), ids == self.space
        new = alone | space
        new[1:] = alone[1:] | alone[:-1] | (space[1:] & ~space[:-1])
        new[begins[:-1][np.diff(begins) > 0]] = True
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(ids)))
        text = np.searchsorted(begins, start, "right") - 1
        word_keys = mix(keys.astype(np.uint64)[text] + (start - begins[text]).astype(np.uint64))
        skipped = Skips(dropout)
        shorter = 1
        for longest in _LENGTHS:
            chosen = np.flatnonzero((length > shorter) & (length <= longest))
            self._merge_words(ids, start[chosen], length[chosen], word_keys[chosen], skipped)
            shorter = longest
        for word in np.flatnonzero(length > shorter).tolist():
            self._merge_long_word(ids, start[word], length[word], word_keys[word], skipped)
        left = ids >= 0
        return ids[left], np.append(0, np.cumsum(left))[begins]

    def _merge_words(self, ids: np.ndarray, start: np.ndarray, length: np.ndarray, keys: np.ndarray, skipped: Skips) -> None:
        """Merge the words at ``start`` in place; merged pieces leave -1 where their right part began."""
        if not len(start):
            return
        width = int(length.max())
        places = np.arange(width)
        agenda = np.full((len(start), width), _NONE)
        row, column = np.nonzero(places[1:] < length[:, None])
        agenda[row, column] = self._merge_of(ids[start[row] + column], ids[start[row] + column + 1], column)
        # From here on a place in the matrices is one number, as a place in ids is.
        entries = agenda.reshape(-1)
        size = np.ones(agenda.size, np.int64)
        size_of_ending = np.ones(agenda.size, np.int64)
        cell, end_cell = np.arange(len(start)) * width, np.arange(len(start)) * width + length
        rows = np.arange(len(start))
        while len(rows):
            best = (agenda if len(rows) == len(agenda) else agenda[rows]).min(1)
            rows, best = rows[best != _NONE], best[best != _NONE]
            left = cell[rows] + (best >> _PLACE & 0xFFFF)
            entries[left] = _NONE
            go = ~skipped(keys[rows], best)
            row, left, piece = rows[go], left[go], best[go] & 0xFFFFFF
            right = left + size[left]
            end = right + size[right]
            to_ids = start[row] - cell[row]
            ids[left + to_ids], ids[right + to_ids] = piece, -1
            size[left] = size_of_ending[end - 1] = end - left
            entries[right] = _NONE
            inner = np.flatnonzero(end < end_cell[row])
            at = left[inner]
            entries[at] = self._merge_of(piece[inner], ids[end[inner] + to_ids[inner]], at - cell[row[inner]])
            inner = np.flatnonzero(left > cell[row])
            at = left[inner] - size_of_ending[left[inner] - 1]
            entries[at] = self._merge_of(ids[at + to_ids[inner]], piece[inner], at - cell[row[inner]])

    def _merge_long_word(self, ids: np.ndarray, start: int, length: int, key: np.uint64, skipped: Skips) -> None:
        word = ids[start:start + length]
        before, after = np.arange(-1, length - 1).tolist(), np.arange(1, length + 1).tolist()
        pieces = word.tolist()
        agenda: list[tuple[int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            merge = self._merge_table.get(pieces[left] << _PLACE | pieces[right])
            if merge is not None:
                heapq.heappush(agenda, (merge >> _RANK, left, merge & 0xFFFFFF, pieces[left] << _PLACE | pieces[right]))

        for left in range(length - 1):
            propose(left, left + 1)
        while agenda:
            rank, left, piece, pair = heapq.heappop(agenda)
            right = after[left]
            if right >= length or pieces[left] < 0 or pieces[left] << _PLACE | pieces[right] != pair:
                continue
            if skipped(np.array([key]), np.array([rank << _RANK | (left & 0xFFFF) << _PLACE | piece]))[0]:
                continue
            pieces[left], pieces[right] = piece, -1
            after[left] = after[right]
            if after[left] < length:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        word[:] = pieces


class Skips:
    """Decides which merges are skipped, by a hash of the word's key and the merge."""

    def __init__(self, dropout: float) -> None:
        self._below = np.uint64(int(dropout * (1 << 53)))

    def __call__(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        return mix(keys ^ mix(merges.astype(np.uint64))) >> np.uint64(11) < self._below


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; the default lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _runs(sizes: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows of about ``_CHUNK_CHARS`` together; a larger row is alone."""
    begin = total = 0
    row = -1
    for row, size in enumerate(sizes):
        if row > begin and total + size > _CHUNK_CHARS:
            yield begin, row
            begin, total = row, 0
        total += size
    if row >= begin:
        yield begin, row + 1


def encode_documents(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, pieces) for each row of ``docs`` (doc_id, text): the text as piece numbers of ``model``.

    Null and empty texts have no pieces.  ``dropout`` 0 gives the model's own
    encoding.  Rows with the same doc_id and text get the same pieces.
    """
    encoder = PieceEncoder(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("text").fill_null("").to_pylist()
            for begin, end in _runs(map(len, texts)):
                some = doc_ids.slice(begin, end - begin)
                keys = mix(np.asarray(some.fill_null(-1)).astype(np.uint64) ^ mix(np.array([seed], np.uint64)))
                ids, begins = encoder.encode(texts[begin:end], keys, dropout)
                pieces = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([some, pieces], ["doc_id", "pieces"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        encode, "doc_id long, pieces array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (with a column pieces) plus text, which the ``pieces`` stand for; null has an empty one."""
    schema = encoded.drop("text").schema.add("text", "string")
    names = [f.name for f in schema][:-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            column = batch.column("pieces")
            for begin, end in _runs(column.value_lengths().fill_null(0).to_pylist()):
                rows = batch.slice(begin, end - begin)
                texts = known.decode([ids or [] for ids in rows.column("pieces").to_pylist()])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*names, "text"])

    return encoded.drop("text").mapInArrow(decode, schema)
