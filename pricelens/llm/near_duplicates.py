"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is its k smallest
shingle hashes.  The work goes in five steps:

1. Documents with equal shingle sets form a class; one of them stands for it.
2. Inverted lists of retained values find documents that overlap.  Two sets
   with a Jaccard similarity of 0.75 share none of their 12 smallest values
   with a probability below 1e-7.
3. A list with up to ``LIST_SIZE`` documents yields its pairs.  In longer lists
   (a passage that many documents quote, or a large group of near copies) the
   documents are listed again under each run of four neighbouring sketch
   values, which unrelated documents hardly ever share; short documents also
   under shorter runs.  Every long list of either kind pairs each document with
   the list's most typical one, which links most of a group at little cost.
4. The sketch of the union estimates each pair's similarity; pairs that are
   far below the limit go.
5. The whole texts of the remaining pairs confirm or reject the link exactly.
6. Long lists of runs that overlap form a family.  Where a family's documents are
   not all in one component by then, those of different components are compared
   with each other exactly, in blocks.

The linked documents' components are the groups of near copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.block_comparison import compare_families
from pricelens.llm.text_arrays import shingle_sets
from pricelens.operators.components import connected_components
from pricelens.session import checkpoint_dir

SKETCH_SIZE = 64
LISTED_VALUES = 12
LIST_SIZE = 16
#: Lengths of runs, with the shingle counts from and below which documents have them.  The fewer values a pair at the
#: limit has, the shorter are the runs that it surely shares.  The ranges overlap, as its sizes may differ by a third.
RUNS = ((4, 64, 1 << 62), (2, 16, 86), (1, 0, 22))
#: A pair at the limit is estimated lower than this once in 100,000 times.
ESTIMATE_SLACK = 0.25
#: Documents whose list entries one task deals out.  More tasks would only add files and overhead.
TASK_DOCS = 5_000


def sketch_documents(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) of each row of ``docs`` (doc_id, text).

    ``set_id`` is equal for equal shingle sets.  Null and wordless texts have no
    shingles and an empty sketch.
    """
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:SKETCH_SIZE])
                    for s in shingle_sets(batch["text"], width)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [r[0] for r in rows],
                                "set_id": [r[1] for r in rows], "sketch": [r[2] for r in rows]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        sketches, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def in_few_tasks(rows: DataFrame, documents: int) -> DataFrame:
    """``rows`` about some ``documents`` in no more partitions than these need, as each one writes files of its own to a shuffle.

    Rows stay as they are if that would not halve the partitions, since joins may then use how they are dealt out.
    """
    tasks = 1 + documents // TASK_DOCS
    return rows.coalesce(tasks) if 2 * tasks < int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def listed(entries: DataFrame) -> DataFrame:
    """``entries`` (key, doc) whose key has another document, with the list's length.

    Counting ``doc`` keeps both columns in the count's input, so that one shuffle serves the count and the join.
    """
    entries = entries.repartition("key")
    lengths = entries.groupBy("key").agg(F.count("doc").alias("length")).where("length > 1")
    return entries.join(lengths, "key")


def _pairs_within(entries: DataFrame) -> DataFrame:
    short = entries.where(F.col("length") <= LIST_SIZE)
    return (short.select("key", F.col("doc").alias("a"))
            .join(short.select("key", F.col("doc").alias("b")), "key").where("a < b").select("a", "b"))


def _pairs_with_typical(entries: DataFrame, copies: DataFrame) -> DataFrame:
    """Each document of a long list with the one whose values are the most widely shared.

    That is the text from which a group's copies were edited, or the closest to
    it.  Edits that leave the sketch alone give ties; the text with the most
    exact copies then comes first.
    """
    typical = (entries.groupBy("doc").agg(F.sum("length").alias("listed")).join(copies, "doc")
               .select("doc", F.struct("listed", "copies").alias("shared")))
    long = entries.where(F.col("length") > LIST_SIZE).select("key", "doc").join(typical, "doc")
    centres = long.groupBy("key").agg(F.max(F.struct("shared", "doc"))["doc"].alias("centre"))
    return (long.join(centres, "key").where("doc != centre")
            .select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")))


def _runs() -> Column:
    """Hashes of the runs of neighbouring sketch values."""
    none = F.array().cast("array<bigint>")
    return F.concat(*[F.when((F.col("n_shingles") >= least) & (F.col("n_shingles") < below), F.expr(
        f"transform(sequence(1, size(sketch) - {n - 1}), i -> xxhash64({n}, slice(sketch, i, {n})))")).otherwise(none)
        for n, least, below in RUNS])


def candidate_pairs(nodes: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b) of ``nodes`` (doc, copies, n_shingles, sketch) that may reach ``similarity``.

    The second result has pairs that hold the documents of each long list of runs together, similar or not.
    """
    documents = nodes.count()
    few = lambda rows: in_few_tasks(rows.checkpoint(), documents)
    single = few(listed(in_few_tasks(nodes, documents).select("doc", F.explode(F.slice("sketch", 1, LISTED_VALUES)).alias("key"))))
    crowded = single.where(F.col("length") > LIST_SIZE).select("doc").distinct()
    runs = few(listed(in_few_tasks(nodes.join(crowded, "doc"), documents).select("doc", F.explode(F.array_distinct(_runs())).alias("key"))))
    copies = nodes.select("doc", "copies")
    together = few(_pairs_with_typical(runs, copies).distinct())
    pairs = (_pairs_within(single).unionByName(_pairs_within(runs))
             .unionByName(_pairs_with_typical(single, copies))
             .unionByName(together).distinct())
    side = lambda name: nodes.select(F.col("doc").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                     F.col("sketch").alias(f"s_{name}"))
    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(union, F.array_intersect("s_a", "s_b")))
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
            .where(common >= (similarity - ESTIMATE_SLACK) * F.size(union)).select("a", "b"))
    return near, together


def confirm_pairs(pairs: DataFrame, docs: DataFrame, similarity: float, width: int = 5) -> DataFrame:
    """The ``pairs`` (a, b) whose whole texts have at least ``similarity``."""
    percent = round(100 * similarity)

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = dict(zip(range(2 * len(batch)), shingle_sets([*batch["text_a"], *batch["text_b"]], width)))
            keep = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                a, b = known[i], known[i + len(batch)]
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = common and 100 * common >= percent * (len(a) + len(b) - common)
            yield batch.loc[keep, ["a", "b"]]

    text = lambda name: docs.select(F.col("doc_id").cast("long").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInPandas(similar, "a long, b long"))


def _joined_families(nodes: DataFrame, together: DataFrame, groups: DataFrame, docs: DataFrame, similarity: float,
                     width: int) -> DataFrame:
    """(doc, label) of ``groups`` after all documents that ``together`` links were compared, too."""
    families = connected_components(together, "a", "b").toDF("doc", "family")
    members = (families.join(nodes.select("doc", "copies", "n_shingles"), "doc").join(groups, "doc", "left")
               .select("doc", "family", "copies", "n_shingles", F.coalesce("label", "doc").alias("component")))
    apart = members.groupBy("family").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    members = members.join(apart.select("family"), "family").checkpoint()
    found = compare_families(members, docs, similarity, width).where("component != label").select("component", "label").distinct()
    joined = connected_components(found, "component", "label").toDF("component", "joined")
    return (nodes.select("doc").join(groups, "doc", "left").withColumn("component", F.coalesce("label", "doc"))
            .join(joined, "component", "left").select("doc", F.coalesce("joined", "component").alias("label")))


def near_duplicates(docs: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Documents are linked when the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``similarity``.  ``component_id`` is the
    smallest doc_id that links reach; ``kept`` marks the document that has it.
    Documents without words are linked with nothing.  Rows that share a doc_id
    count as one document.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = sketch_documents(docs, width).checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("copies")))
    nodes = (sketches.join(classes, ["set_id"]).where("doc_id = doc")
             .select("doc", "copies", "n_shingles", "sketch").dropDuplicates(["doc"]).checkpoint())
    pairs, together = candidate_pairs(nodes, similarity)
    groups = connected_components(confirm_pairs(pairs, docs, similarity, width), "a", "b").withColumnRenamed("node", "doc")
    groups = _joined_families(nodes, together, groups, docs, similarity, width)
    component = F.coalesce("label", "doc", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
            .join(groups, "doc", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def distinct_documents(docs: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and more) that ``near_duplicates`` keeps, as they are.

    One of several rows with the same doc_id stays.  Rows without a doc_id stay.
    """
    copies = near_duplicates(docs, similarity, width).where("NOT kept").select("doc_id").distinct()
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = docs.select("doc_id", own.alias("own"), F.struct(*docs.columns).alias("row"))
    return rows.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "own"]).select("row.*")
