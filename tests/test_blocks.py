"""Searches that write no row for each pair of a query or a word with a document, and their scores."""

import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import ranking
from quarry.operators.paging import top_k_per_group
from quarry.session import shared_dir


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(["all", *(f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(rng.randint(0, 40)))]) for _ in range(300)]
    rows = [(f"d{i:03}", t) for i, t in enumerate([*texts, texts[5], texts[5], None, ""])]
    return spark.createDataFrame(rows, "id string, text string")


@pytest.fixture(scope="module")
def queries(spark):
    rng = random.Random(4)
    texts = ["all", "all w1", "w1 w1", "w2 absent", "absent", "w3 w1 w2", None, "", "all w1"]
    texts += [" ".join(f"w{rng.randint(1, 20)}" for _ in range(rng.randint(1, 4))) for _ in range(40)]
    return ranking.query_table(spark.createDataFrame(list(enumerate(texts)), "qid long, text string"), "qid", "text")


def _written_rows(spark, job):
    """The result of `job`, and the most rows of a table that it wrote on the way."""
    root = f"{shared_dir(spark)}/quarry"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    rows = job().collect()
    return rows, max(spark.read.parquet(f"{root}/{name}").count() for name in set(os.listdir(root)) - before)


def test_best_hits_equal_those_of_the_full_ranking(spark, docs, queries):
    def first(hits):
        return top_k_per_group(hits, ["qid"], [F.round("score", 9).desc(), "id"], 7, tiebreak_cols=["id"]).select("qid", "rank", "id", "score")

    want = sorted(first(ranking.rank(docs, "id", "text", queries, slop=5)).collect())
    got, written = _written_rows(spark, lambda: first(ranking.rank_best(docs, "id", "text", queries, 7, slop=5, block_postings=700)))
    got.sort()
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r["score"] for r in got] == pytest.approx([r["score"] for r in want])
    assert written <= docs.select(F.explode(F.array_distinct(F.split("text", " ")))).count()


def test_hit_counts_equal_those_of_the_full_ranking(spark, docs, queries):
    hits = ranking.rank(docs, "id", "text", queries, slop=5)
    want = hits.groupBy("qid").agg(F.count("*"), F.count_if("every_slot"), F.count_if(F.col("phrase_freq") > 0))
    got, written = _written_rows(spark, lambda: ranking.count_hits(docs, "id", "text", queries, slop=5, block_postings=700))
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))
    assert written <= docs.select(F.explode(F.array_distinct(F.split("text", " ")))).count()


def test_fuzzy_ranking_writes_no_row_for_each_word(spark, docs):
    exact = {r["id"]: r["score"] for r in ranking.search(spark, docs, "id", "text", "all").collect()}
    got, written = _written_rows(spark, lambda: ranking.fuzzy_rank(docs, "id", "text", ["alll"]))  # one edit from "all"
    assert {r["id"]: r["score"] for r in got} == pytest.approx({i: score * 2 / 3 for i, score in exact.items()})
    assert written <= docs.count()
