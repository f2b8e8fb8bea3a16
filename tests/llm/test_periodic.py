"""Periodic runs against a brute-force search, on texts made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import periodic


def _brute(words):
    runs = {}
    for q in range(len(words) // 4, 0, -1):
        k = 0
        while k + q < len(words):
            if words[k] != words[k + q]:
                k += 1
                continue
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - k >= max(6, 4 * q):
                runs[k, end + q - k] = q
            k = end + 1
    found = sorted((s, q, n) for (s, n), q in runs.items())
    gone = {i for s, q, n in found for i in range(s + q, s + n)}
    return [(s, n, q) for s, q, n in found], " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    rng = random.Random(3)
    out = [None, "", " \n", "a", "a " * 5, "a a\na\ta a a", "b " * 700, "x y " * 4, "x y " * 3 + "x", "é ü é ü é ü é ü z é ü"]
    for size, letters in [(40, "ab"), (60, "abc"), (300, "ab"), (30, "a")] * 12:
        words = [rng.choice(letters) for _ in range(size)]
        at, p = rng.randrange(size), rng.randint(1, 9)
        words[at:] = (words[at:at + p] * size)[:size - at]
        out.append("  ".join(words))
    return out + ["ab " * 3 + "cd " * 9 + "ab cd " * 5, "x" * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(_texts())] + [(5, _texts()[5], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string")


def test_runs_equal_brute_force(docs):
    out = docs.select("text", periodic.collapse_runs("text").alias("c")).collect()
    for r in out:
        runs, collapsed = _brute((r["text"] or "").split())
        assert ([tuple(x) for x in r["c"]["runs"]], r["c"]["collapsed"]) == (runs, collapsed)


def test_strongest_run(docs):
    out = docs.select("text", periodic.strongest_run(periodic.collapse_runs("text")["runs"]).alias("b")).collect()
    for r in out:
        runs, _ = _brute((r["text"] or "").split())
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2])) if runs else None
        assert (tuple(r["b"]) if r["b"] else None) == best


def test_empty_table(docs):
    assert docs.limit(0).select(periodic.collapse_runs("text").alias("c")).select(F.size("c.runs")).collect() == []
