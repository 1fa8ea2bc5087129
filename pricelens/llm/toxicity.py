"""Toxicity as an ordinal severity, by cumulative-link regression on sparse text features.

Grades run from 0 (harmless) to 3 (severe).  One weight per feature is shared by
all grades, and ordered thresholds part them: P(grade > k) is the logistic
function of the document's weighted features less threshold k.  The result is
the expected severity.

Labels say only whether a document is toxic.  The grade of a toxic training
document follows from how much wording it has that is typical of toxic
documents, in three equal parts.  Features are the presence of lower-cased words
and of their first 4, 5 and 6 bytes, which catch inflected forms.  Training
drives most weights to exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.labelled import labelled_texts
from pricelens.llm.text_arrays import NOT_ALPHANUMERIC, chunks

BITS = 20
PREFIXES = (4, 5, 6)
GRADES = 4
#: Documents with one or two toxic words reach this chance, and harmless ones stay below it.
LEAST_CHANCE = 0.3


def _features(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of texts, text of each feature, feature) for a few texts at a time."""
    shift = np.uint64(64 - BITS)
    for _, batch in chunks(texts, lower=True, separators=NOT_ALPHANUMERIC):
        doc, found = [batch.doc], [batch.word_hashes() >> shift]
        for n in PREFIXES:
            long = batch.ends - batch.starts >= n
            starts = batch.starts[long]
            doc.append(batch.doc[long])
            found.append((batch.span_hash(starts, starts + n) ^ np.uint64(n << 50)) >> shift)
        yield len(batch.counts), np.concatenate(doc), np.concatenate(found).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Feature weights and ascending thresholds; a model without labels to learn from finds nothing."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: Iterable[str | None]) -> np.ndarray:
        """P(grade > k) for each text and k."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights
        parts = []
        for size, doc, found in _features(texts):
            weighted = table[found] != 0
            present = np.unique(doc[weighted] << BITS | found[weighted])
            score = np.bincount(present >> BITS, table[present & ((1 << BITS) - 1)], size)
            parts.append(_sigmoid(score[:, None] - self.thresholds))
        return np.concatenate(parts) if parts else np.zeros((0, GRADES - 1))


def _telling(toxic: np.ndarray, doc: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Mask of the features typical of toxic documents: in 3 and 0.5% of them at least, and 20 times as often as elsewhere."""
    inside, outside = (np.bincount(found[side[doc]], minlength=1 << BITS) for side in (toxic, ~toxic))
    return (inside >= max(3, 0.005 * toxic.sum())) & (inside / toxic.sum() > 20 * outside / (~toxic).sum())


def _grades(toxic: np.ndarray, doc: np.ndarray, found: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Grades from labels: 0, or 1 to 3 by how many features typical of toxic documents a text has."""
    amount = np.bincount(doc, telling[found], len(toxic))
    steps = np.quantile(amount[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    return np.where(toxic, 1 + np.searchsorted(steps, amount), 0)


def fit_severity(sample: pd.DataFrame, penalty: float = 3e-4, rounds: int = 1000) -> SeverityModel:
    """Fit on ``sample`` (label, features), one row per document."""
    empty = SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(GRADES - 1, 40.0))
    toxic = sample["label"].to_numpy(dtype=float, na_value=0) > 0
    if not toxic.any() or toxic.all():
        return empty
    doc = np.repeat(np.arange(len(sample)), sample["features"].map(len))
    found = np.concatenate(sample["features"].tolist()).astype(np.int64)
    telling = _telling(toxic, doc, found)
    grade = _grades(toxic, doc, found, telling)
    used = np.flatnonzero(telling)
    place = np.full(1 << BITS, -1)
    place[used] = np.arange(len(used))
    kept = place[found] >= 0
    doc, column = doc[kept], place[found[kept]]
    above = grade[:, None] > np.arange(GRADES - 1)
    # Accelerated proximal gradient steps.  A feature's step allows for all that occur with it.
    weights = ahead = np.zeros(len(used))
    thresholds = np.arange(1.0, GRADES)
    together = np.maximum(1, np.bincount(doc, minlength=len(sample)))
    step = 4 / (GRADES - 1) * len(sample) / np.bincount(column, together[doc], len(used))
    for t in range(rounds):
        score = np.bincount(doc, ahead[column], len(sample))
        error = _sigmoid(score[:, None] - thresholds) - above
        slope = np.bincount(column, error.sum(1)[doc], len(used)) / len(sample)
        moved = ahead - step * slope
        new = np.maximum(0, moved - step * penalty)
        ahead = new + t / (t + 3) * (new - weights)
        weights = new
        thresholds = np.maximum.accumulate(thresholds + error.mean(0))
    chosen = weights != 0
    return SeverityModel(used[chosen], weights[chosen], thresholds)


def training_features(texts: DataFrame) -> DataFrame:
    """(doc_id, label, features) for ``texts`` (doc_id, text, label)."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = []
            for size, doc, found in _features(batch["text"]):
                both = np.unique(doc << BITS | found)
                held += np.split((both & ((1 << BITS) - 1)).astype(np.int32), np.searchsorted(both >> BITS, np.arange(1, size)))
            yield batch[["doc_id", "label"]].assign(features=held)

    return texts.select("doc_id", "label", "text").mapInPandas(
        extract, "doc_id long, label double, features array<int>")


def learn_severity(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> SeverityModel:
    """A model from about ``per_label`` documents of each value of ``labels`` (doc_id, toxic)."""
    texts = labelled_texts(docs, labels, "toxic", per_label)
    rows = training_features(texts.selectExpr("cast(doc_id as long) doc_id", "cast(label as double) label", "text"))
    return fit_severity(rows.toPandas().sort_values("doc_id", ignore_index=True))


def score_toxicity(docs: DataFrame, model: SeverityModel, least: float = LEAST_CHANCE) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with severity (expected grade, 0 to 3), grade and toxic.

    ``grade`` is the number of thresholds more likely passed than not.  ``toxic``
    says whether the first is passed with a chance of ``least`` or more.  Null
    and empty texts are harmless.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            above = model.exceeds(batch["text"])
            grade = (above >= 0.5).sum(1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": above.sum(1), "grade": grade,
                                "toxic": above[:, 0] >= least})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        score, "doc_id long, severity double, grade int, toxic boolean")


def harmless_documents(docs: DataFrame, model: SeverityModel, least: float = LEAST_CHANCE) -> DataFrame:
    """The rows of ``docs`` (with a column text) that aren't toxic, as they are; null and empty texts stay."""
    @F.pandas_udf("boolean")
    def harmless(texts: pd.Series) -> pd.Series:
        return pd.Series(model.exceeds(texts)[:, 0] < least, dtype=bool)

    return docs.where(harmless(F.col("text").cast("string")))
