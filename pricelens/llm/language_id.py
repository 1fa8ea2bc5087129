"""Languages of texts, and of the spans of texts that mix them.

The scripts of a word's letters narrow its languages to those that use them.
Each remaining language scores the word by the three-letter sequences in it, and
the Viterbi algorithm picks the sequence of languages with the best total, where
every change of language costs a penalty.  Neighbouring words of one language
form a span.  The text's language is the one with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.labelled import sample_by_label

UNDETERMINED = "und"
BITS = 16
#: Code-point ranges of scripts.
SCRIPTS = [
    (0x0041, 0x024F, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"), (0x0530, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x077F, "Arabic"), (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"),
    (0x0B80, 0x0BFF, "Tamil"), (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"), (0x1100, 0x11FF, "Hangul"),
    (0x1E00, 0x1EFF, "Latin"), (0x1F00, 0x1FFF, "Greek"), (0x3040, 0x30FF, "Kana"), (0x3400, 0x9FFF, "Han"),
    (0xAC00, 0xD7AF, "Hangul"),
]
_MOST_CHARS = 1_000_000
#: No letter has a code point from here on.
LETTERS_END = 0x40000


class Letters:
    """For every code point whether it is a letter; for those of the basic plane also its lower case and its script as a bit."""

    def __init__(self) -> None:
        chars = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(1 << 16)]
        self.letter = np.array([*(c.isalpha() for c in chars), *(chr(c).isalpha() for c in range(1 << 16, LETTERS_END))])
        self.lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], np.uint32)
        names = list(dict.fromkeys(name for _, _, name in SCRIPTS))
        self.script = np.zeros(1 << 16, np.int32)
        for low, high, name in SCRIPTS:
            self.script[low:high + 1] = 1 << names.index(name)
        self.script[~self.letter[:1 << 16]] = 0


@dataclass
class Words:
    """Words of a few texts with their three-letter sequences, each range given by where it begins."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    grams: np.ndarray
    first_gram: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray


def _words(texts: list[str], letters: Letters) -> Words:
    points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))) + 1
    basic = np.minimum(points, 0xFFFF).astype(np.int64)
    letter = letters.letter[np.minimum(points, LETTERS_END - 1)]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    low = np.where(letter, letters.lower[basic], 32).astype(np.uint64)
    grams = low[:-2] * np.uint64(0x9E3779B97F4A7C15) + low[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + low[2:] * np.uint64(0x165667B19E3779F9)
    grams = ((grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)).astype(np.int64)
    # A word of n letters has n sequences, counting those with the blanks around it.
    inside = letter[1:-1]
    before = np.concatenate(([0], np.cumsum(inside)))
    text = np.searchsorted(begins, start, "right") - 1
    # reduceat runs on to the next word; what lies between has no script
    scripts = np.bitwise_or.reduceat(letters.script[basic], start) if len(start) else np.zeros(0, np.int32)
    return Words(text, start - begins[text], end - begins[text], grams[inside], before[start - 1], end - start, scripts)


@dataclass
class LanguageModel:
    """Languages, the score of each letter sequence in each, and the scripts each uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    letters: Letters

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word (row) in every language; impossible languages get a very low one."""
        if not len(words.text) or not self.languages:
            return np.zeros((len(words.text), len(self.languages)), np.float32)
        scores = np.add.reduceat(self.scores[words.grams], words.first_gram, axis=0)
        possible = (words.scripts[:, None] & self.scripts) != 0
        return np.where(possible | ~possible.any(1, keepdims=True), scores, scores.min() - 50).astype(np.float32)


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word, for texts with ``counts`` words whose rows follow one another.

    All texts advance by one word at a time, longest first, so each step works on
    an array of those that have such a word.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    longest_first = counts[order]
    active = np.searchsorted(-longest_first, -np.arange(longest_first[0] if len(counts) else 0), "left")
    stay = np.ones(scores.shape, bool)
    from_best = np.zeros(len(scores), np.int16)
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(active.tolist()):
        rows = first[:n] + t
        best = total[:n].argmax(1)
        change = total[np.arange(n), best][:, None] - penalty
        stay[rows] = total[:n] >= change
        from_best[rows] = best
        total[:n] = np.maximum(total[:n], change) + scores[rows]
    path = np.zeros(len(scores), np.int16)
    now = total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = first[:n] + t
        path[rows] = now[:n]
        now[:n] = np.where(stay[rows, now[:n]], now[:n], from_best[rows])
    return path


def _batches(texts: pd.Series) -> Iterator[list[str]]:
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > _MOST_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def learn_languages(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """A model from about ``per_language`` texts of each language of ``labelled`` (doc_id, text, lang).

    Executors count the letter sequences; the driver gets a fixed number of
    counts for each language.
    """
    letters = Letters()
    width = 1 << BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(width + 32, np.int64))
                for texts in _batches(rows["text"]):
                    words = _words(texts, letters)
                    total[:width] += np.bincount(words.grams, minlength=width)
                    for bit in range(32):
                        total[width + bit] += words.letters[(words.scripts >> bit) & 1 == 1].sum()
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "item": found, "n": total[found]})

    sample = sample_by_label(labelled.select("doc_id", "text", "lang"), "lang", per_language)
    counted = sample.select("lang", "text").mapInPandas(count, "lang string, item int, n long")
    table = counted.groupBy("lang", "item").sum("n").toPandas()
    languages = sorted(table["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((width, 0), np.float32), np.zeros(0, np.int64), letters)
    counts = np.zeros((width + 32, len(languages)))
    counts[table["item"].to_numpy(int), np.searchsorted(languages, table["lang"])] = table["sum(n)"]
    likely = np.log(counts[:width] + 0.5) - np.log(counts[:width].sum(0) + 0.5 * width)
    used = counts[width:] > 0.01 * counts[width:].sum(0)
    scripts = (used * (1 << np.arange(32, dtype=np.int64))[:, None]).sum(0)
    return LanguageModel(languages, (likely - likely.mean(1, keepdims=True)).astype(np.float32), scripts, letters)


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for each row of ``docs`` (doc_id, text).

    ``spans`` covers the words with (start, end, lang), in code points with the
    end excluded; ``score`` is the share of letters in spans of ``lang_pred``.
    Texts that are null or have no letter are ``und`` with score 0 and no spans,
    as are all if the model has learned no language.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            parts, text, at = [], [], 0
            for texts in _batches(batch["text"]):
                words = _words(texts, model.letters)
                parts.append((model.word_scores(words), words.start, words.end))
                text.append(words.text + at)
                at += len(texts)
            scores, start, end = (np.concatenate(x) for x in zip(*parts))
            text, size = np.concatenate(text), len(batch)
            if not model.languages:
                text, start, end, scores = text[:0], start[:0], end[:0], scores[:0]
            path = best_path(scores, np.bincount(text, minlength=size), penalty) if len(text) else np.zeros(0, int)
            share = np.bincount(text * len(languages) + path, end - start, size * len(languages)).reshape(size, -1).astype(float)
            share[:, -1] = 1e-9
            best = share.argmax(1)
            certain = np.where(best == len(languages) - 1, 0, share.max(1) / share[:, :-1].sum(1).clip(1))
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (path[1:] != path[:-1]))[:len(text)])
            last = np.append(new[1:], len(text))[:len(new)] - 1
            spans = list(zip(start[new].tolist(), end[last].tolist(), languages[path[new]].tolist()))
            cuts = np.searchsorted(text[new], np.arange(size + 1))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": languages[best], "score": certain,
                                "spans": [[{"start": a, "end": b, "lang": c} for a, b, c in spans[i:j]]
                                          for i, j in zip(cuts[:-1], cuts[1:])]})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        identify, "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>")
