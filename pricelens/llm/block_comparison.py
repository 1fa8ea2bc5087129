"""Exact comparison of all documents of a family, in blocks that fit in one task.

A family is a set of documents among which similar ones may be.  It is dealt out
to blocks by a hash of the document, and each pair of blocks is compared in a
task of its own, by the documents' whole shingle sets.  Blocks whose documents
differ too much in size to be similar are not compared, nor are two blocks that
hold only documents of one component.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text_arrays import shingle_sets

BLOCK_DOCS = 512
BLOCK_SHINGLES = 150_000
#: Shared values that are counted at a time, which bounds the memory.
_COLUMNS = 8192
#: Documents are picked by this many buckets of their doc_id before their texts are shuffled.
_BUCKETS = 1 << 18


def common_values(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` (rows) shares with each set of ``b`` (columns)."""
    sides = [np.concatenate(sets) for sets in (a, b)]
    shared = np.intersect1d(np.unique(sides[0]), np.unique(sides[1]), assume_unique=True)
    entries = []
    for sets, values in zip((a, b), sides):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(shared, values), max(0, len(shared) - 1))
        known = shared[place] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(place[known], kind="stable")
        entries.append((owner[known][order], place[known][order]))
    total = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(shared), _COLUMNS):
        held = []
        for sets, (owner, place) in zip((a, b), entries):
            begin, end = np.searchsorted(place, [start, start + _COLUMNS])
            table = np.zeros((len(sets), min(_COLUMNS, len(shared) - start)), np.float32)
            table[owner[begin:end], place[begin:end] - start] = 1
            held.append(table)
        total += held[0] @ held[1].T
    return total.astype(np.int64)


def smallest_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest label that ``linked`` pairs of rows and columns reach from each."""
    largest = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, largest).min(1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], largest).min(0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def compare_families(members: DataFrame, docs: DataFrame, similarity: float, width: int = 5) -> DataFrame:
    """(doc, component, label, n_links) for each of ``members`` and each pair of blocks that it is in.

    ``members`` has doc, family, component, copies and n_shingles, and ``docs``
    the texts (doc_id, text).  ``label`` is the smallest component that similar
    documents of the two blocks reach; ``n_links`` counts the similar documents
    in the other block, with their copies.
    """
    percent = round(100 * similarity)
    step = max(1e-3, -math.log(similarity)) * (1 + 1e-9)
    large = members.groupBy("family", "component").agg((F.count(F.lit(1)) >= BLOCK_DOCS).alias("large"))
    placed = (members.join(large, ["family", "component"])
              .withColumn("own", F.when(F.col("large"), F.col("component")).otherwise(F.col("family")))
              .withColumn("size", F.floor(F.log("n_shingles") / step)))
    kind = ["family", "size", "large", "own"]
    parts = placed.groupBy(kind).agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts")).checkpoint()
    block = F.struct("size", "large", "own", "part")
    blocks = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("family", block.alias("block"))
    alone = F.col("a.large") & F.col("b.large") & (F.col("a.own") == F.col("b.own"))
    pairs = (blocks.withColumnRenamed("block", "a").join(blocks.withColumnRenamed("block", "b"), "family")
             .where((F.col("a") <= F.col("b")) & (F.col("b.size") - F.col("a.size") <= 1) & ~alone)
             .select("family", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
             .select("family", "block", F.struct("family", "a", "b").alias("pair"),
                     (F.col("block") == F.col("a")).alias("row"), (F.col("block") == F.col("b")).alias("column")))
    members = (placed.join(parts, kind).withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
               .select("family", "doc", "component", "copies", block.alias("block")))
    bucket = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(_BUCKETS))
    wanted = F.broadcast(members.select(bucket("doc").alias("bucket")).distinct())
    texts = (docs.withColumn("bucket", bucket("doc_id")).join(wanted, "bucket", "left_semi")
             .select(F.col("doc_id").cast("long").alias("doc"), "text"))
    texts = members.join(texts, "doc").dropDuplicates(["doc"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = np.empty(len(rows), object)
        sets[:] = [*shingle_sets(rows["text"], width)]
        a, b = np.flatnonzero(rows["row"]), np.flatnonzero(rows["column"])
        if not len(a) or not len(b):
            return pd.DataFrame({"doc": [], "component": [], "label": [], "n_links": []}, dtype="int64")
        sizes, copies, component = np.array([len(s) for s in sets]), rows["copies"].to_numpy(), rows["component"].to_numpy()
        common = common_values(list(sets[a]), list(sets[b]))
        linked = (common > 0) & (100 * common >= percent * (sizes[a][:, None] + sizes[b] - common))
        labels, links = component.copy(), np.zeros(len(rows), np.int64)
        row_labels, column_labels = smallest_labels(linked, component[a], component[b])
        labels[a] = row_labels
        labels[b] = np.minimum(labels[b], column_labels)
        links[b] = copies[a] @ linked
        links[a] = linked @ copies[b]
        return pd.DataFrame({"doc": rows["doc"], "component": component, "label": labels, "n_links": links})

    return (texts.join(pairs, ["family", "block"]).select("pair", "doc", "component", "copies", "text", "row", "column")
            .groupBy("pair").applyInPandas(compare, "doc long, component long, label long, n_links long"))
