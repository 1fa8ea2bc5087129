"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document is kept from training, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_by_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` of the ``rows`` (doc_id and more) of each label, or all if there are fewer.

    The doc_id's hash decides, so the same table gives the same sample.  Rows
    without a label are left out.  Labels are few: one number for each goes
    through the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[x for r in counts for x in (F.lit(r[label]), F.lit(int(min(1.0, per_label / r["count"]) * _STEPS)))])
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < share[F.col(label)])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, text, label) for a sample of ``labels`` (doc_id, ``label``).

    The sample is at most a few times ``per_label`` doc_ids, so it is broadcast
    and the texts stay where they are.
    """
    chosen = sample_by_label(labels.select("doc_id", F.col(label).alias("label")), "label", per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
