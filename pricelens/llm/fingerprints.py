"""Document fingerprints: MinHash signatures that show how alike two texts are.

A text's five-word shingles are hashed once, and each of 64 universal hash
functions keeps the smallest value over all shingles.  The share of positions at
which two fingerprints agree estimates the Jaccard similarity of the shingle
sets.  Documents that agree in a band of positions are candidates for near copies,
and their whole texts decide.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.near_duplicates import confirm_pairs, in_few_tasks, listed, near_duplicates
from pricelens.llm.text_arrays import chunks, shingle_sets, shingles
from pricelens.operators.components import connected_components
from pricelens.session import checkpoint_dir

FUNCTIONS = 64
#: Positions of a signature that make a band.  Two texts with a similarity of 0.75 share none of the 21 bands once in 100,000 times.
BAND = 3
#: Documents of a band that are compared pair by pair.
BAND_DOCS = 16
#: A pair's share of equal positions is further below its similarity than this once in 100,000 times.
ESTIMATE_SLACK = 0.25
PICK_BUCKETS = 1 << 20


def signatures(texts: Iterable[str | None], width: int = 5) -> np.ndarray:
    """One row of 16-bit values per text; texts without words have the largest value throughout."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, FUNCTIONS, dtype=np.uint32)
    parts = []
    for _, batch in chunks(texts, lower_ascii=True):
        values, counts = shingles(batch, width)
        filled = np.flatnonzero(counts)
        first = (np.cumsum(counts) - counts)[filled]
        rows = np.full((len(counts), FUNCTIONS), 0xFFFF, np.uint16)
        short = (values.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
        if len(filled):
            for k in range(FUNCTIONS):
                rows[filled, k] = np.minimum.reduceat(short * factors[k] + offsets[k], first) & np.uint32(0xFFFF)
        parts.append(rows)
    return np.concatenate(parts) if parts else np.zeros((0, FUNCTIONS), np.uint16)


def as_text(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def _distinct_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, set_id, fingerprint) of each row of ``docs`` that has words; ``set_id`` is equal for equal shingle sets."""
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in shingle_sets(batch["text"], width)]
            rows = pd.DataFrame({"doc_id": batch["doc_id"], "set_id": sets, "fingerprint": [r.tobytes() for r in signatures(batch["text"], width)]})
            yield rows[rows["set_id"].notna()]

    return docs.where("doc_id IS NOT NULL").selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        prints, "doc_id long, set_id binary, fingerprint binary")


def _agreeing(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose fingerprints agree in at least the share ``least`` of all positions."""
    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[name]), np.uint16).reshape(-1, FUNCTIONS) for name in ("print_a", "print_b"))
            yield batch.loc[(a == b).mean(1) >= least, ["a", "b"]]

    side = lambda name: nodes.select(F.col("doc").alias(name), F.col("fingerprint").alias(f"print_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(near, "a long, b long")


def _picked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is a ``wanted`` doc, and a few others, without a shuffle of ``rows``.

    What is broadcast are the buckets that the wanted documents fall in, ``PICK_BUCKETS`` numbers at most.
    """
    bucket = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(PICK_BUCKETS)).cast("int")
    held = F.broadcast(wanted.select(bucket("doc").alias("_bucket")).distinct())
    return rows.withColumn("_bucket", bucket(key)).join(held, "_bucket", "left_semi").drop("_bucket")


def matching_documents(docs: DataFrame, similarity: float = 0.75, width: int = 5) -> DataFrame:
    """(doc_id, match_id) for each document with a near copy of a smaller doc_id; ``match_id`` is the smallest of its group.

    Near copies have a Jaccard similarity of at least ``similarity`` by their whole texts,
    and groups are what such links hold together.  Documents with equal shingle
    sets share one entry.  Those that share a band are compared pair by pair.  Bands with more
    than ``BAND_DOCS`` documents, such as a much quoted passage or a large group of copies, would give
    too many pairs.  Their documents are grouped by their sketches instead, which finds
    all links among them.  Texts without words and rows without a doc_id match nothing.
    Rows that share a doc_id count as one document.
    """
    checkpoint_dir(docs.sparkSession)
    sets = _distinct_sets(docs, width).checkpoint()
    nodes = sets.groupBy("set_id", "fingerprint").agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("copies")).checkpoint()
    documents = nodes.count()
    few = lambda rows: in_few_tasks(rows.checkpoint(), documents)
    nodes = in_few_tasks(nodes, documents)
    bands = F.expr(f"transform(sequence(0, {FUNCTIONS // BAND - 1}), i -> xxhash64(i, substring(fingerprint, i * {2 * BAND} + 1, {2 * BAND})))")
    shared = few(listed(nodes.select("doc", F.explode(bands).alias("key"))))
    crowded = few(shared.where(F.col("length") > BAND_DOCS).select("doc").distinct())
    short = shared.where(F.col("length") <= BAND_DOCS).join(crowded.withColumn("crowded", F.lit(True)), "doc", "left")
    side = lambda name: short.select("key", F.col("doc").alias(name), F.col("crowded").alias(f"crowded_{name}"))
    pairs = side("a").join(side("b"), "key").where("a < b AND (crowded_a IS NULL OR crowded_b IS NULL)").select("a", "b").distinct()
    pairs = few(pairs)
    ends = lambda edges: edges.select(F.explode(F.array("a", "b")).alias("doc"))
    pairs = _agreeing(pairs, _picked(nodes, "doc", ends(pairs)), similarity - ESTIMATE_SLACK)
    pairs = few(pairs)

    docs = docs.select("doc_id", "text")
    confirmed = confirm_pairs(pairs, _picked(docs, "doc_id", ends(pairs)), similarity, width)
    grouped = near_duplicates(_picked(docs, "doc_id", crowded), similarity, width).where("NOT kept").select(F.col("component_id").alias("a"), F.col("doc_id").alias("b"))
    equal = sets.select("set_id", "doc_id").join(nodes.where("copies > 1").select("set_id", "doc"), "set_id").where("doc < doc_id").select(F.col("doc").alias("a"), F.col("doc_id").alias("b"))
    links = confirmed.unionByName(grouped).unionByName(equal)
    return connected_components(links, "a", "b").where("node != label").toDF("doc_id", "match_id")


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` with each text compressed, beside a hash that puts rows with one doc_id in order."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                *(batch[name] for name in ("doc_id", "run", "extra", "hash")),
                pa.array([zlib.compress((text.as_py() or "").encode("utf-8", "replace")) for text in batch["text"]], pa.binary())],
                ["doc_id", "run", "extra", "hash", "packed"])

    return rows.select("doc_id", "run", "extra", F.xxhash64("text").alias("hash"), "text").mapInArrow(
        pack, "doc_id long, run int, extra int, hash long, packed binary")


def _with_next(docs: DataFrame) -> DataFrame:
    """``docs``, packed, dealt out so that each task has one run of them in descending doc_id, and the one that follows.

    Runs are cut at quantiles of doc_id.  The first document of every run also
    goes to the end of the run before it, marked by ``extra``; the very first
    goes to the end of the last run.  One row per run passes the driver.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.withColumn("_place", F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf"))))
    cuts = placed.approxQuantile("_place", [i / runs for i in range(1, runs)], 0.2 / runs)
    splits = [float("-inf"), *sorted({c for c in cuts if abs(c) != float("inf")}), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_place", outputCol="_run").transform(placed) if len(splits) > 2 else placed.withColumn("_run", F.lit(0.0))
    placed = placed.withColumn("run", F.col("_run").cast("int"))
    heads = sorted(tuple(r) for r in placed.groupBy("run").agg(F.max("doc_id")).collect())
    before = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    before = F.broadcast(spark.createDataFrame(before, "_head long, _before int"))
    own, extra = F.struct("run", F.lit(0).alias("extra")), F.struct(F.col("_before").alias("run"), F.lit(1).alias("extra"))
    copies = F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, extra))
    rows = (placed.join(before, F.col("doc_id").eqNullSafe(F.col("_head")), "left").select("doc_id", "text", F.explode(copies).alias("at"))
            .select("doc_id", "text", "at.*"))
    return (_packed(rows).repartitionById(runs, "run")
            .sortWithinPartitions("run", "extra", F.desc_nulls_last("doc_id"), "hash", "packed"))


def _edited(packed: list[bytes], extra: list[int], lengths: list[int], digests: list[str]) -> Iterator[str]:
    """The edited text of each document but the last and the ``extra`` ones; its length before and its digest are added to the lists."""
    following = zlib.decompress(packed[0]).decode()
    for i in range(len(packed) - 1):
        text, following = following, zlib.decompress(packed[i + 1]).decode()
        if not extra[i]:
            third = len(text) // 3
            edited = text[:len(text) - third] + following[:third]
            lengths.append(len(text))
            digests.append(hashlib.sha256(edited.encode()).hexdigest())
            yield edited


def fingerprint_edits(docs: DataFrame, width: int = 5) -> DataFrame:
    """Fingerprints of each row of ``docs`` (doc_id, text), of an edited text and of the next document.

    The edited text has the last third of the code points replaced by as many
    from the start of the next document, in descending doc_id; after the last
    comes the first.  ``near_edited`` and ``near_next`` are the shares of equal
    positions.  Null counts as empty; rows with one doc_id stand in a fixed order.

    Texts travel compressed and without their fingerprints, and a task unpacks only a few at a time.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True) if held is not None else batch
            held = rows.iloc[-1:]
            use = np.flatnonzero(rows["extra"].to_numpy()[:-1] == 0)
            prints = signatures((zlib.decompress(packed).decode() for packed in rows["packed"]), width)
            lengths, digests = [], []
            changed = signatures(_edited(rows["packed"].tolist(), rows["extra"].tolist(), lengths, digests), width)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].iloc[use], "n_chars": lengths, "edited_sha256": digests,
                "fingerprint": as_text(prints[use]), "edited_fingerprint": as_text(changed),
                "near_edited": (prints[use] == changed).mean(1), "near_next": (prints[use] == prints[use + 1]).mean(1)})

    return _with_next(docs.selectExpr("cast(doc_id as long) doc_id", "text")).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
