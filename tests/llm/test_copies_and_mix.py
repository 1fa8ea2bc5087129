"""Near copies, fingerprints and source mixing against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from pricelens.llm import fingerprints, near_duplicates, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {doc: shingle_set(text) for doc, text in rows}
    label = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[b] < label[a]:
                label[a], changed = label[b], True
    return label


@pytest.fixture
def copied(prose):
    rows = [(i, prose(i, 60)) for i in range(20)]
    rows += [(100 + i, prose(3, 60).upper()) for i in range(5)]
    for i in range(40):  # near copies of one text, more than a short list holds
        words = prose(500, 120).split()
        words[i * 3] = f"changed{i}"
        rows.append((200 + i, " ".join(words)))
    passage = prose(900, 30)  # a passage that unrelated documents share
    rows += [(300 + i, f"{prose(1000 + i, 80)} {passage}") for i in range(30)]
    chain = prose(700, 100).split()  # each is near the one before only
    rows += [(400 + i, " ".join(chain[i * 6:] + prose(800, 40).split()[:i * 6])) for i in range(5)]
    return rows + [(600, None), (601, ""), (602, " \n\t"), (603, "two words"), (604, "Two  words"), (605, "other words"), (606, "é x")]


def test_near_copies_match_all_pairs(spark, copied):
    found = near_duplicates.near_duplicates(spark.createDataFrame(copied, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(copied)
    assert {r.doc_id: r.n_shingles for r in found} == {doc: len(shingle_set(text)) for doc, text in copied}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_groups_match_all_pairs(spark, prose):
    rows = []
    for i in range(300):  # copies that are often nearer to each other than to the text they come from
        rng, words = random.Random(i), prose(500, 304).split()
        for place in rng.sample(range(304), rng.randint(5, 12)):
            words[place] = f"changed{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    letter = prose(900, 140)  # a form letter with an own part of any length
    rows += [(1000 + i, f"{letter} {prose(2000 + i // 2, 1 + i % 45)}") for i in range(200)]
    rows += [(2000 + i, " ".join(prose(950, 20).split()[i % 5:] + [f"end{i % 40}"] * (i % 4))) for i in range(60)]  # short ones
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(rows)


def test_distinct_documents_keep_columns_and_one_row_of_each(spark):
    rows = [(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, None, 9), (3, None, 9), (None, "a b c d e f", 1)]
    left = near_duplicates.distinct_documents(spark.createDataFrame(rows, DOCS + ", set_id int"))
    assert left.columns == ["doc_id", "text", "set_id"]
    assert sorted((r.doc_id or 0, r.set_id) for r in left.collect()) == [(0, 1), (1, 7), (3, 9)]


def test_near_copies_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_fingerprints_of_edits(spark, prose):
    rows = [(i * 3, prose(i % 9, 5 + 40 * (i % 4))) for i in range(30)] + [(1000, None), (1001, "é"), (1002, "")]
    rows += [(2 ** 60 + i * 7 % 20, prose(i, 30)) for i in range(20)]  # numbers that a double can't tell apart
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(spark.createDataFrame(rows, DOCS)).collect()}
    order = sorted(rows, reverse=True)
    for (doc, text), (following, other) in zip(order, [*order[1:], order[0]]):
        text, other = text or "", other or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        assert found[doc].n_chars == len(text)
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingle_set(text), shingle_set(other)
        if a and b:
            assert abs(found[doc].near_next - len(a & b) / len(a | b)) < 0.3
        assert (found[doc].fingerprint == found[following].fingerprint) == (a == b)


def test_fingerprints_take_little_memory_beside_the_texts(prose):
    texts = [prose(i, 400) for i in range(1500)]
    assert sum(map(len, texts)) > 3_000_000
    tracemalloc.start()
    try:
        fingerprints.signatures(texts)
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


def test_small_tables_are_dealt_out_by_few_tasks(spark):
    rows = spark.range(0, 100, 1, 7)
    count = lambda documents: near_duplicates.in_few_tasks(rows, documents).rdd.getNumPartitions()
    assert [count(100), count(3 * near_duplicates.TASK_DOCS)] == [1, 7]


def test_each_task_edits_one_run_of_documents(spark, prose):
    docs = spark.createDataFrame([(i, prose(i % 9, 20)) for i in range(800)], DOCS)
    sizes = [n for (n,) in fingerprints._with_next(docs).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == 8 and max(sizes) < 200  # the session has 8 shuffle partitions


def test_shared_bands_are_shuffled_once(spark):
    entries = spark.createDataFrame([(i, i // 2) for i in range(20)], "doc long, key long")
    listed = near_duplicates.listed(entries)
    assert {(r.doc, r.length) for r in listed.collect()} == {(i, 2) for i in range(20)}
    plan = listed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(key", plan)) == 1 + plan.count("ReusedExchange")


def _matched(spark, rows):
    """The smallest doc_id of each document's group of matches."""
    found = dict(map(tuple, fingerprints.matching_documents(spark.createDataFrame(rows, DOCS)).collect()))
    return {doc: found.get(doc, doc) for doc, _ in rows if doc is not None}


def test_matching_documents_match_all_pairs(spark, copied):
    assert _matched(spark, [*copied, (None, copied[0][1])]) == brute_components(copied)


def test_matches_in_crowded_bands(spark, prose):
    passage, rows = prose(900, 90), []
    for i in range(120):  # a quoted passage, with near copies in pairs among those that quote it
        words = f"{prose(2000 + i // 2, 90)} {passage}".split()
        words[i % 60] = f"changed{i}"
        rows.append((i, " ".join(words)))
    for i in range(150):  # copies that are often nearer to each other than to the text they come from
        rng, words = random.Random(i), prose(500, 304).split()
        for place in rng.sample(range(304), rng.randint(5, 12)):
            words[place] = f"changed{rng.randrange(10**6)}"
        rows.append((1000 + i, " ".join(words)))
    assert _matched(spark, rows) == brute_components(rows)


def test_nothing_matches_in_an_empty_table(spark):
    assert _matched(spark, []) == {}


def test_mix_comes_near_its_targets(spark, prose):
    sizes = {"a": 300, "b": 60, "c": 40, None: 20}
    rows = [(i * 10 + k, prose(i, 1 + i % 23), source) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(9001, None, "a"), (9002, "", "empty")]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    mixed = source_mix.mix_sources(docs).toPandas()
    assert sorted(mixed["doc_id"]) == sorted(r[0] for r in rows)
    assert (mixed["size"].sum(), mixed["copies"].max() <= 2) == (sum(len((t or "").split()) for _, t, _ in rows), True)
    mixed["taken"] = mixed["size"] * mixed["copies"]
    for _, group in mixed.groupby("source", dropna=False):
        target = group["target"].iloc[0]
        assert target <= 2 * group["size"].sum() + 1e-6
        assert abs(group["taken"].sum() - target) <= 2 * group["size"].max()
    again = source_mix.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(mixed["doc_id"], mixed["copies"]))
    taken = source_mix.mixed_documents(docs)
    assert taken.columns == docs.columns and taken.count() == mixed["copies"].sum()
