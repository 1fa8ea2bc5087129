"""Lines that many documents repeat, such as menus and licence notes, found and dropped.

The work goes in four steps:

1. Each task passes the hashes of its documents' lines through two Bloom
   filters: what it has seen once, and what it has seen again.  The tasks'
   filters are put together, and a hash that two tasks know counts as seen twice.
2. Lines that the second filter knows are suspects.  Only these are shuffled, as
   digests with the numbers of their lines, and counted exactly.
3. The lines that enough documents hold are listed by document.
4. The lists meet the texts.  Spark sends short lists to all tasks; where they
   are long, the texts are shuffled once.

The filters have eight bits for each line of the corpus, up to ``MOST_BYTES``.
Beyond that more lines are suspects, and the result stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text_arrays import WordBatch, chunks
from pricelens.session import work_dir

MOST_BYTES = 1 << 26
_PART_BYTES = 1 << 18


def _places(hashes: np.ndarray, size: int) -> np.ndarray:
    """Two bits of a filter of ``size`` bytes for each hash."""
    return (np.stack((hashes, hashes >> np.uint64(32))) & np.uint64(8 * size - 1)).astype(np.int64)


def knows(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _places(hashes, len(bits))
    return ((bits[at >> 3] >> (at & 7)) & 1).all(0)


def remember(bits: np.ndarray, hashes: np.ndarray) -> None:
    at = _places(hashes, len(bits)).ravel()
    np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def line_keys(batch: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number, first byte and end of each line that holds more than white space, stripped."""
    breaks = np.flatnonzero(batch.data == 10)
    line = np.searchsorted(breaks, batch.starts)
    new = (line[1:] != line[:-1]) | (batch.doc[1:] != batch.doc[:-1])
    first, last = (np.flatnonzero(x[:len(line)]) for x in (np.append(True, new), np.append(new, True)))
    text = batch.doc[first]
    return text, line[first] - np.searchsorted(breaks, batch.offsets)[text], batch.starts[first], batch.ends[last]


def _seen_again(docs: DataFrame, size: int) -> np.ndarray:
    """The second Bloom filter over the lines of all documents, each document's lines counted once."""
    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for rows in batches:
            for _, batch in chunks(rows["text"], lower_ascii=True):
                text, _, start, end = line_keys(batch)
                hashes = batch.span_hash(start, end)
                order = np.lexsort((hashes, text))
                own = np.append(True, (np.diff(text[order]) != 0) | (np.diff(hashes[order]) != 0))[:len(text)]
                hashes, documents = np.unique(hashes[order][own], return_counts=True)
                remember(again, hashes[(documents > 1) | knows(once, hashes)])
                remember(once, hashes)
        pack = zstandard.ZstdCompressor(level=1).compress
        for at in range(0, size, _PART_BYTES):
            if once[at:at + _PART_BYTES].any():
                yield pd.DataFrame({"at": [at], "once": [pack(once[at:at + _PART_BYTES].tobytes())],
                                    "again": [pack(again[at:at + _PART_BYTES].tobytes())]})

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack, unpack = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        held = once = again = None
        for rows in batches:
            for at, *parts in rows.itertuples(index=False):
                new_once, new_again = (np.frombuffer(unpack(p), np.uint8) for p in parts)
                if at == held:
                    again |= new_again | (once & new_once)
                    once |= new_once
                    continue
                if held is not None:
                    yield pd.DataFrame({"at": [held], "again": [pack(again.tobytes())]})
                held, once, again = at, new_once.copy(), new_again.copy()
        if held is not None:
            yield pd.DataFrame({"at": [held], "again": [pack(again.tobytes())]})

    parts = (docs.select("text").mapInPandas(filters, "at long, once binary, again binary").repartition("at")
             .sortWithinPartitions("at").mapInPandas(together, "at long, again binary"))
    whole, unpack = np.zeros(size, np.uint8), zstandard.ZstdDecompressor().decompress
    for part in parts.collect():  # as many bytes as the filter has, at most
        whole[part["at"]:part["at"] + _PART_BYTES] = np.frombuffer(unpack(bytes(part["again"])), np.uint8)
    return whole


def _suspects(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, row, key, lines) of the lines that the second filter knows; ``key`` is a 128-bit digest."""
    again = docs.sparkSession.sparkContext.broadcast(_seen_again(docs, size))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found: dict[tuple[int, bytes], list[int]] = {}
            for at, batch in chunks(rows["text"], lower_ascii=True):
                text, line, start, end = line_keys(batch)
                known = knows(again.value, batch.span_hash(start, end))
                data = batch.data.tobytes()
                for i, n, a, b in zip(*((x[known]).tolist() for x in (text + at, line, start, end))):
                    found.setdefault((i, hashlib.blake2b(data[a:b], digest_size=16).digest()), []).append(n)
            owner = [i for i, _ in found]
            yield pd.DataFrame({"doc_id": rows["doc_id"].iloc[owner].array, "row": rows["row"].iloc[owner].array,
                                "key": [key for _, key in found], "lines": list(found.values())})

    return docs.mapInPandas(look_up, "doc_id long, row long, key binary, lines array<int>")


def drop_repeated_lines(docs: DataFrame, documents: int = 10, keep_first: bool = False, most_bytes: int = MOST_BYTES) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for each row of ``docs`` (doc_id, text), without lines that many documents hold.

    Lines stand between \\n.  They are compared without white space at their ends
    and with A-Z in lower case; a line that at least ``documents`` rows hold goes
    everywhere, or with ``keep_first`` everywhere but in the row with the smallest
    doc_id, where its first occurrence stays.  Lines of white space always stay.  Null texts
    read as empty, which is one line.  Rows equal in doc_id and text are treated
    alike.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("text"))
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    total = docs.agg(F.sum(n_lines)).first()[0] or 0
    size = min(most_bytes, 1 << max(10, int(total).bit_length()))
    folder = work_dir(spark, "repeated_lines")
    _suspects(docs, size).write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    (suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
     .where(F.col("n") >= documents).select("key", "first").write.parquet(f"{folder}/frequent"))
    gone = suspects.join(spark.read.parquet(f"{folder}/frequent"), "key")
    if keep_first:
        gone = gone.withColumn("lines", F.when(order == F.col("first"), F.slice("lines", 2, F.size("lines"))).otherwise(F.col("lines")))
    (gone.groupBy("doc_id", "row").agg(F.flatten(F.collect_set("lines")).alias("gone"))
     .write.parquet(f"{folder}/gone"))
    gone = spark.read.parquet(f"{folder}/gone").withColumnsRenamed({"doc_id": "_doc", "row": "_row"})

    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        def left(text: str | None, numbers: np.ndarray | None) -> str | None:
            if text is None:
                return None
            numbers = set(numbers.tolist())
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
        return pd.Series([*map(left, texts, gone)], dtype=object)

    changed = F.size("gone") > 0
    return (docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("row") == F.col("_row")), "left")
            .select("doc_id", F.when(changed, without(F.when(changed, F.col("text")), "gone")).otherwise(F.col("text")).alias("text"),
                    n_lines.cast("long").alias("n_lines"), F.when(changed, F.size("gone")).otherwise(0).cast("long").alias("n_dropped")))
