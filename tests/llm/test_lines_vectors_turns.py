"""Repeated lines, whitened embeddings and repaired conversations against plain versions of the same rules."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelens.llm import conversation_repair, embedding_whitening, repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def plain_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


@pytest.fixture
def lined(prose):
    rng = random.Random(3)
    common = [prose(i, 1 + i % 7) for i in range(30)] + ["É tu", "x"]
    rows = []
    for i in range(120):
        lines = [rng.choice(common) if rng.random() < 0.4 else prose(1000 + i * 9 + k, 6) for k in range(rng.randint(1, 9))]
        rows.append((i, "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.1 else x) + rng.choice(["", "\r", " "]) for x in lines)))
    return rows + [(500, None), (501, ""), (502, "\n\n"), (503, " \n"), (None, f"{common[0]}\nown line"), (504, "\n".join([common[0]] * 3 + ["end"])),
                   (7, rows[7][1]), (7, "another text of the same number")]


@pytest.mark.parametrize("most_bytes", [repeated_lines.MOST_BYTES, 16])  # the small filters know every line, which only costs time
def test_lines_of_many_documents_go(spark, lined, most_bytes):
    held = Counter(key for _, text in lined for key in {plain_key(x) for x in (text or "").split("\n")} if key)
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(lined, "doc_id long, text string"), documents=6, most_bytes=most_bytes).collect()
    expected = []
    for doc, text in lined:
        lines = (text or "").split("\n")
        left = [x for x in lines if held[plain_key(x)] < 6]
        expected.append((doc, "\n".join(left), len(lines), len(lines) - len(left)))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert 0 < sum(r.n_dropped for r in found) < sum(r.n_lines for r in found)


def test_the_first_of_repeated_lines_can_stay(spark):
    rows = [(3, "A note\nown"), (1, "x\na note \na note"), (2, "a note")]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), documents=2, keep_first=True)
    assert {r.doc_id: r.text for r in found.collect()} == {1: "x\na note ", 2: "", 3: "own"}


def test_lines_of_an_empty_table(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whitened_vectors_are_the_covariances_eigenvectors(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 64).astype(int) + 1_000_000
    x = np.hstack([x, x[:, :1], np.full((400, 1), 7)])  # a repeated and a constant column
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([x, np.repeat(x[:1], 300, 0)]))]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    model = embedding_whitening.learn_whitening(vectors, most=16)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    assert model.n == len(fit) and len(model.values) == 12 and model.identity_error < 1e-9
    assert np.allclose(model.values, values[::-1][:12], rtol=1e-9)
    found = embedding_whitening.whiten(vectors, model).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 700 * 12
    whitened = found["whitened"].to_numpy().reshape(700, 12)
    expected = (x - fit.mean(0)) @ axes[:, ::-1][:, :12] / np.sqrt(values[::-1][:12])
    assert np.allclose(np.abs(whitened[:400]), np.abs(expected), atol=1e-6)
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    assert found["deviation"].iloc[0] == sum((n * int(a) - s) ** 2 for a, s in zip(x[0], sums))
    assert np.allclose(found["explained"].iloc[:12], values[::-1][:12] / values.sum())


def test_vectors_without_spread_or_rows_have_no_components(spark):
    for rows in ([], [(1, [5, 5]), (2, [5, 5])]):
        vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
        assert embedding_whitening.whiten(vectors, embedding_whitening.learn_whitening(vectors)).collect() == []


def plain_repair(turns: list[str]) -> tuple[int, str]:
    """The cheapest edits by a search over all of them in the order of cost and letters."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, role = heapq.heappop(queue)
        if at == len(turns) and role in ("", "a"):
            return cost, letters
        if (at, role) in done:
            continue
        done.add((at, role))
        heapq.heappush(queue, (cost + 3, letters + "I", at, after[role][-1]))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, role))
            if fault != "x":
                more = 3 * (fault == "t")
                heapq.heappush(queue, (cost + 3 + more, letters + "R", at + 1, after[role][-1]))
                if initial in after[role]:
                    heapq.heappush(queue, (cost + more, letters + "K", at + 1, initial))


def test_edits_are_the_cheapest_and_first(spark):
    rng = random.Random(8)
    kinds = {"-": "Made up {}.", "t": "made up {}", "x": " "}  # conversations made up for the test
    rows, expected = [], {}
    for conv in range(300):
        size = rng.choice([1, 2, 5, 9, 17, 33, 70])
        turns = [rng.choice("sua?" if rng.random() < 0.4 else "ua"[i % 2]) + rng.choice("-----tx") for i in range(size)]
        rows += [(conv, i, {"s": "system", "u": "user", "a": "assistant", "?": "tool"}[t[0]], kinds[t[1]].format(i)) for i, t in enumerate(turns)]
        expected[conv] = plain_repair(turns)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    repaired = conversation_repair.repair_conversations(turns)
    found = {r.conv_id: (r.cost, r.audit) for r in conversation_repair.summarise_repairs(repaired).collect()}
    assert found == expected
    after = defaultdict(str)
    for r in repaired.collect():
        after[r.conv_id] += (r.new_role or "")[:1]
    assert all(not roles.removeprefix("s").replace("ua", "") and roles != "s" for roles in after.values())


def test_faults_and_digests_of_turns(spark):
    # a conversation made up for the test
    rows = [(1, None, "user", None), (1, 4, "user", "Hello."), (1, 5, "assistant", "Hi"), (1, 5, "assistant", "Hi"), (1, 9, "user", "Hello."), (2, 0, None, None)]
    found = conversation_repair.summarise_repairs(conversation_repair.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    first, second = sorted(map(tuple, found))
    assert first[:8] == (1, 3, 1, 2, 1, 2, 15, "DKKDD")
    assert second[:8] == (2, 0, 1, 0, 0, 0, 4, "D")
