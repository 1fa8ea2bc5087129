"""The main text of web pages, by a linear-chain conditional random field over their blocks.

A page is a sequence of blocks of text.  Each block has features: the elements
it stands in, the names those have, its length, its links and its ending.  The
model gives every feature a weight for main text and against it, and a penalty
to every change between the two from one block to the next.  It is trained on
labelled pages; the Viterbi algorithm then finds the best labels of a whole page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.html_blocks import blocks
from pricelens.llm.labelled_pages import labelled_pages
from pricelens.llm.language_id import best_path


@dataclass
class BlockModel:
    """Feature weights (above 0 for main text), the constant, and the penalty of a change."""

    weights: dict[str, float]
    constant: float
    penalty: float

    def score(self, features: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features.split(" "))


def _expected(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """For pages side by side (rows): P(main) of every block, and the expected number of changes."""
    pages, most = scores.shape
    move = np.exp(-penalty * (1 - np.eye(2)))
    local = np.stack((np.ones_like(scores), np.exp(np.clip(scores, -30, 30))), 2)
    ahead, back = np.ones((most, pages, 2)), np.ones((most, pages, 2))
    for t in range(most):
        now = local[:, t] * (ahead[t - 1] @ move if t else 1)
        ahead[t] = now / now.sum(1, keepdims=True)
    for t in range(most - 2, -1, -1):
        now = (local[:, t + 1] * back[t + 1]) @ move
        back[t] = np.where((t + 1 < lengths)[:, None], now / now.sum(1, keepdims=True), 1)
    both = ahead * back
    changes = 0.0
    for t in range(1, most):
        joint = ahead[t - 1][:, :, None] * move * (local[:, t] * back[t])[:, None, :]
        changes += ((joint[:, 0, 1] + joint[:, 1, 0]) / joint.sum((1, 2)))[t < lengths].sum()
    return (both[:, :, 1] / both.sum(2)).T, changes


def learn_blocks(pages: Iterable[str] | None = None, shrink: float = 0.1, rounds: int = 150) -> BlockModel:
    """Train on ``pages``, whose elements of main text have the attribute data-main.

    The default are pages put together from parts that are common on the web.
    ``shrink`` pulls weights towards 0.
    """
    found = [b for b in map(blocks, labelled_pages() if pages is None else pages) if b]
    names: dict[str, int] = {}
    lengths = np.array([len(b) for b in found])
    row, column, feature, main = [], [], [], np.zeros((len(found), lengths.max()))
    for i, page in enumerate(found):
        for t, (_, place, wording, is_main) in enumerate(page):
            used = [names.setdefault(f, len(names)) for f in f"{place} {wording}".split(" ")]
            row += [i] * len(used)
            column += [t] * len(used)
            feature += used
            main[i, t] = is_main
    cell = np.array(row) * main.shape[1] + np.array(column)
    feature = np.array(feature)
    there = np.arange(main.shape[1]) < lengths[:, None]
    changes = (np.diff(main, axis=1) != 0)[there[:, 1:]].sum()
    weights = np.zeros(len(names) + 2)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        scores = np.bincount(cell, weights[feature], main.size).reshape(main.shape) + weights[-2]
        likely, expected = _expected(scores, lengths, weights[-1])
        error = np.where(there, likely - main, 0)
        slope = np.concatenate((np.bincount(feature, error.reshape(-1)[cell], len(names)), [error.sum(), changes - expected])) + shrink * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        weights -= 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
        weights[-1] = max(0.0, weights[-1])
    return BlockModel(dict(zip(names, weights.tolist())), float(weights[-2]), float(weights[-1]))


def main_texts(pages: Iterable[str], model: BlockModel) -> list[str]:
    """The main blocks of each page, joined by spaces."""
    found = [blocks(html, model.weights) for html in pages]
    known: dict[str, float] = {}
    score = lambda features: known[features] if features in known else known.setdefault(features, model.score(features))
    main = [score(place) + score(wording) + model.constant for page in found for _, place, wording, _ in page]
    counts = np.array([len(page) for page in found])
    path = best_path(np.column_stack((np.zeros(len(main)), main)), counts, model.penalty).tolist() if main else []
    label = iter(path)
    return [" ".join([text for text, *_ in page if next(label)]) for page in found]


def extract_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``pages`` plus text: the main text of each page's ``html``; null and empty pages have an empty one."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        texts: list[str] = []
        for begin in range(0, len(html), 200):
            texts += main_texts(html.iloc[begin:begin + 200].fillna(""), model)
        return pd.Series(texts, dtype=object)

    return pages.withColumn("text", extract(F.col("html").cast("string")))
