"""Mixing the documents of several sources to target weights by systematic sampling.

Every document of a source is expected to be taken target / source size times.
The expected copies are summed up along the source, one random offset per
source is added, and a document is emitted once for every whole number that the
sum crosses at it.  So each document is taken its expected number of times,
rounded up or down, and the source as a whole as often as expected.  Documents
stand in order of size, which keeps the words taken near the target too.

A source may hold most of the table.  Its running sum is therefore taken in
blocks of a range partitioning, each continued from the total of those before.
All sums are decimals, so the result doesn't depend on where blocks begin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir

#: Words are runs of characters other than space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
_COPIES = "decimal(38,12)"


def word_count(text: str) -> F.Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, from its (source, source_size).

    Sources in code-point order, null last, have ``weights`` in turn and divide
    ``share`` times all words.  A target stops at ``most`` times the source's
    size, and what is over is divided among the others by weight.  That is the
    same as one level for all: a source gets its weight times the level, or its
    limit if that is less.  The level that follows from taking the first sources
    as limited, in order of limit by weight, is highest where it holds.  The
    windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    full = F.col("source_size") * most
    ranked = Window.orderBy((full / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, rest = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(full, F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 7) -> DataFrame:
    """(doc_id, size, source, source_size, target, copies) for each row of ``docs`` (doc_id, text, source).

    ``size`` is the number of words and ``copies`` how often the mix takes the
    document.  Null texts have size 0, and a source without words has the target
    0 and is not taken.  A null source is a source like others.  The same table
    and ``seed`` give the same mix; equal rows share their copies in any order.
    """
    checkpoint_dir(docs.sparkSession)
    parts = docs.select("doc_id", "source", word_count("text").alias("size"))
    ordered = (parts.repartitionByRange(F.col("source"), F.col("size"), F.col("doc_id"))
               .withColumn("block", F.spark_partition_id()).checkpoint())
    targets = source_targets(ordered.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    per_source = targets.withColumn("expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast(_COPIES))
    known = F.col("docs.source").eqNullSafe(F.col("by.source"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), F.lit(10 ** 12)).cast(_COPIES) / 10 ** 12
    blocks = (ordered.groupBy("source", "block").agg(F.count(F.lit(1)).alias("rows")).alias("docs")
              .join(per_source.alias("by"), known)
              .select("docs.source", "block", "source_size", "target", "expected", (F.col("rows") * F.col("expected")).alias("sum"))
              .withColumn("start", F.coalesce(F.sum("sum").over(
                  Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + offset))
    placed = (ordered.alias("docs").join(blocks.alias("by"), known & (F.col("docs.block") == F.col("by.block")))
              .select("docs.*", "source_size", "target", "start", "expected"))
    upto = F.col("start") + F.sum("expected").over(
        Window.partitionBy("source", "block").orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn("upto", upto)
            .withColumn("copies", (F.floor("upto") - F.floor(F.col("upto") - F.col("expected"))).cast("int"))
            .select("doc_id", "size", "source", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as it is taken.

    ``options`` are those of ``mix_sources``.  Rows that share a doc_id are taken
    as often as the first of them.
    """
    taken = mix_sources(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    return (rows.join(taken, F.col("id").eqNullSafe(F.col("doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
