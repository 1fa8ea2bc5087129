"""Preparing a text corpus for training: five stages from raw documents to pieces.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is
stored as Parquet, and the next stage starts from what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import near_duplicates, piece_encoding, secret_scan, source_mix, toxicity
from pricelens.session import work_dir
from pricelens.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that aren't toxic, by a model learned from the labelled ones among them."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.harmless_documents(docs, toxicity.learn_severity(docs, labels))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return near_duplicates.distinct_documents(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    return secret_scan.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents taken as often as brings each source to its share of words."""
    return source_mix.mixed_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, pieces) for each document of the mix."""
    return piece_encoding.encode_documents(docs, piece_encoding.read_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; results lie in a new folder below the checkpoint folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    root = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
