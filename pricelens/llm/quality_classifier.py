"""Document quality from word vectors, by a small neural network with calibrated probabilities.

Word vectors come from random indexing: every word has a fixed random vector,
and its context vector is the sum of those of the words around it.  A word
counts once as it is and once by its shape ("Aa", "A!", "a%"), so that unseen
words say something too; a word that repeats the one before it has a shape of
its own.  A document is the mean of its words' context vectors.  A network with
one hidden layer tells good from bad, and a temperature of 1 or more fitted on documents that
it was not trained on turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.labelled import labelled_texts
from pricelens.llm.text_arrays import WordBatch, chunks

BITS = 14
SIZE = 24
WINDOW = 2
_REPEATED = 1


def _symbols(batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word and one for its shape."""
    shift = np.uint64(64 - BITS)
    words = batch.word_hashes()
    shapes = (batch.shapes().word_hashes() >> shift).astype(np.int64)
    again = (words[1:] == words[:-1]) & (batch.doc[1:] == batch.doc[:-1])
    shapes[1:][again] = _REPEATED
    return (words >> shift).astype(np.int64), shapes + (1 << BITS)


def index_vectors() -> np.ndarray:
    """The fixed random vectors, sparse and ternary."""
    return np.random.default_rng(4).choice([-1, 0, 0, 0, 1], (2 << BITS, SIZE)).astype(np.float32)


def context_vectors(texts: Iterable[str | None]) -> np.ndarray:
    """For every word and shape the sum of the index vectors of the words and shapes around it."""
    own = index_vectors()
    total = np.zeros(own.shape, np.float64)
    for _, batch in chunks(texts):
        words, shapes = _symbols(batch)
        both = own[words] + own[shapes]
        around = np.zeros_like(both)
        for step in range(1, WINDOW + 1):
            near = (batch.doc[step:] == batch.doc[:-step])[:, None]
            around[step:] += both[:-step] * near
            around[:-step] += both[step:] * near
        for d in range(SIZE):
            total[:, d] += np.bincount(np.concatenate((words, shapes)), np.tile(around[:, d], 2), len(total))
    return total


def unit_vectors(total: np.ndarray) -> np.ndarray:
    """Context vectors of length 1, less what all have in common; unseen words have a zero vector."""
    norm = np.linalg.norm(total, axis=1, keepdims=True)
    unit = np.divide(total, norm, out=np.zeros_like(total), where=norm > 0)
    seen = norm[:, 0] > 0
    unit[seen] -= unit[seen].mean(0) if seen.any() else 0
    return unit.astype(np.float32)


def pooled(texts: Iterable[str | None], vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean vector of its words, that of their shapes, and its length; zeros if it is empty."""
    parts = []
    for _, batch in chunks(texts):
        filled = np.flatnonzero(batch.counts)
        rows = np.zeros((len(batch.counts), 2 * SIZE + 1), np.float32)
        if len(filled):
            for k, symbols in enumerate(_symbols(batch)):
                sums = np.add.reduceat(vectors[symbols], batch.first[filled], axis=0)
                rows[filled, k * SIZE:(k + 1) * SIZE] = sums / batch.counts[filled, None]
        rows[:, -1] = np.log1p(batch.counts)
        parts.append(rows)
    return np.concatenate(parts) if parts else np.zeros((0, 2 * SIZE + 1), np.float32)


@dataclass
class QualityModel:
    """Word vectors, scaling of the pooled vectors, the network's weights, and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (rows - self.mean) / self.spread
        return inputs, np.tanh(inputs @ self.layers[0] + self.layers[1])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability that the label is 1."""
        output = self.hidden(rows)[1] @ self.layers[2] + self.layers[3]
        return 1 / (1 + np.exp(-np.clip(output / self.temperature, -30, 30)))


def fit_network(rows: np.ndarray, good: np.ndarray, vectors: np.ndarray, hidden: int = 32,
                rounds: int = 60) -> QualityModel:
    """Train on four fifths of ``rows`` by Adam and fit the temperature on the rest."""
    rng = np.random.default_rng(5)
    model = QualityModel(vectors, rows.mean(0), rows.std(0) + 1e-3,
                         [rng.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], hidden)), np.zeros(hidden),
                          rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    check = np.arange(len(rows)) % 5 == 4
    train = np.flatnonzero(~check)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in model.layers]
    t = 0
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            t += 1
            inputs, middle = model.hidden(rows[part])
            error = (model.probabilities(rows[part]) - good[part]) / len(part)
            back = np.outer(error, model.layers[2]) * (1 - middle ** 2)
            slopes = [inputs.T @ back + 1e-4 * model.layers[0], back.sum(0), middle.T @ error + 1e-4 * model.layers[2], error.sum(keepdims=True)]
            for weights, slope, (first, second) in zip(model.layers, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                weights -= 0.003 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    if check.any():
        def loss(temperature: float) -> float:
            model.temperature = temperature
            p = np.clip(model.probabilities(rows[check]), 1e-9, 1 - 1e-9)
            return -np.mean(np.where(good[check] > 0, np.log(p), np.log(1 - p)))
        model.temperature = min(np.geomspace(1, 8, 31).tolist(), key=loss)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> QualityModel:
    """A model from about ``per_label`` documents of each value of ``labels`` (doc_id, quality).

    The word vectors are learned from all of ``docs``, labelled or not; the sample
    is for the network.  Executors turn texts into sums and vectors of fixed
    sizes; the driver fits the network on those.  With labels of one value only,
    that value is always predicted.
    """
    texts = labelled_texts(docs, labels, "quality", per_label).selectExpr(
        "cast(doc_id as long) doc_id", "cast(label as double) label", "text")

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = context_vectors(text for batch in batches for text in batch["text"])
        found = np.flatnonzero(np.abs(total).sum(1))
        yield pd.DataFrame(total[found], columns=parts).assign(symbol=found)

    parts = [f"v{i}" for i in range(SIZE)]
    sums = (docs.select("text").mapInPandas(gather, ", ".join(f"{p} double" for p in parts) + ", symbol int")
            .groupBy("symbol").agg(*[F.sum(p) for p in parts]).toPandas().to_numpy())
    vectors = np.zeros((2 << BITS, SIZE))
    vectors[sums[:, 0].astype(int)] = sums[:, 1:]
    vectors = unit_vectors(vectors)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "label"]].assign(pooled=list(pooled(batch["text"], vectors)))

    rows = texts.mapInPandas(pool, "doc_id long, label double, pooled array<float>").toPandas().sort_values("doc_id")
    if not len(rows):
        return fit_network(np.zeros((1, 2 * SIZE + 1)), np.ones(1), vectors)
    return fit_network(np.stack(rows["pooled"]), rows["label"].to_numpy(), vectors)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text): the probability of label 1.

    Null and empty texts are scored as texts of no words.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": model.probabilities(pooled(batch["text"], model.vectors))})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(score, "doc_id long, score double")
