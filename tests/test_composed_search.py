"""Composed searches, the saved index, spelling suggestions, highlights and
recall counts.  All texts are made up for these tests."""

import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from quarry.operators import ranking, spelling
from quarry.operators.clauses import Bool, Holds, Text, bool_search
from quarry.operators.postings import TermIndex
from quarry.plans import articles, logs, people
from quarry.session import new_location
from tests.test_search_jobs import _osa

RED = '<span style="color:red">{}</span>'


@pytest.fixture(scope="module")
def docs(spark):
    rows = [("a", "java spark", "x", 1), ("b", "spark", "java", 2), ("c", "java java x y z", None, 3), ("d", None, "java", None)]
    return spark.createDataFrame(rows, "id string, body string, title string, n int")


def _scores(df):
    return {r["id"]: r["score"] for r in df.collect()}


def test_optional_clauses_change_scores_and_filters_change_rows(docs):
    must, should, low = Text("body", "java"), Text("title", "java"), Holds(F.col("n") < 3)
    plain = _scores(bool_search(docs, "id", must))
    assert plain == pytest.approx(_scores(ranking.search(docs.sparkSession, docs, "id", "body", "java")))
    assert _scores(bool_search(docs, "id", Bool(must=[must], should=[should]))).keys() == plain.keys()
    assert _scores(bool_search(docs, "id", Bool(must=[must], filters=[low]))) == {"a": plain["a"]}
    assert _scores(bool_search(docs, "id", Bool(must=[must], must_not=[low]))) == {"c": plain["c"]}


def test_nested_clauses_and_least_number_of_optional_ones(docs):
    either = Bool(should=[Text("body", "spark"), Text("title", "java")])
    both = Bool(should=either.should, at_least=2)
    assert set(_scores(bool_search(docs, "id", either))) == {"a", "b", "d"}
    assert set(_scores(bool_search(docs, "id", both))) == {"b"}
    assert set(_scores(bool_search(docs, "id", Bool(must=[Holds(F.col("n") > 1, boost=8.0)], must_not=[both])))) == {"c"}
    assert _scores(bool_search(docs, "id", Text("body", "java spark", every=True))).keys() == {"a"}
    assert _scores(bool_search(docs, "id", Text("body", " !"))) == {}


def test_index_answers_like_the_text_and_opens_only_the_terms_folders(spark, docs):
    index = TermIndex.build(docs, "id", ["body", "title"], new_location(spark, "test-index"))
    for query in ("java spark", "java", "java java", "none", ""):
        assert _scores(index.search("body", query, 50)) == pytest.approx(_scores(ranking.search(spark, docs, "id", "body", query, slop=50)))
    plan = index._places("body", ["java"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "(bucket" in plan and "EqualTo(term,java)" in plan


def test_edit_distance_and_suggestions_by_brute_force(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(1, 13))) for _ in range(260)})
    known, asked = words[::2], words[1::2] + ["abcabcabcabcabcabc"]
    vocabulary = spark.createDataFrame([(w, len(w) % 3) for w in [*known, "bacabcabcabcabccab"]], "term string, articles long")
    got = {r["token"]: (r["edits"], r["suggestion"])
           for r in spelling.closest_words(spark.createDataFrame([(w,) for w in asked], "token string"), vocabulary).collect()}
    want = {}
    for w in asked:
        allowed = 0 if len(w) <= 2 else 1 if len(w) <= 5 else 2
        near = [(_osa(w, k), -(len(k) % 3), k) for k in [*known, "bacabcabcabcabccab"] if allowed and _osa(w, k) <= allowed]
        if near:
            want[w] = (min(near)[0], min(near)[2])
    assert got == want and want


def test_recall_counts(spark, sf001):
    rows = {r["request_id"]: r for r in articles.search_recall(spark, sf001).collect()}
    queries = {r["request_id"]: r for r in spark.read.parquet(f"{sf001}/search_requests.parquet")
               .withColumn("w", F.array_distinct(articles.tokens("query_text"))).collect()}
    toks = [set(r["t"] or []) for r in spark.read.parquet(f"{sf001}/articles.parquet").select(articles.tokens("content").alias("t")).collect()]
    assert rows.keys() == queries.keys()
    for key, q in queries.items():
        words, r = set(q["w"] or []), rows[key]
        assert r["any_hits"] == sum(bool(words & t) for t in toks)
        assert r["all_hits"] == (sum(words <= t for t in toks) if words else 0)
        assert r["near_hits"] <= r["all_hits"] and (len(words) != 1 or r["near_hits"] == r["any_hits"])


def test_people_highlights_follow_tokens(spark, tmp_path):
    rows = [("1", "xxxpeazioyyyy_a", None), ("2", "XPEAZIO b", "APeazioB, c"), ("3", "peazoi", "none"), ("4", "other", None), ("5", None, "")]
    spark.createDataFrame(rows, "id string, name string, account string").select(
        "id", "name", F.lit(1).alias("age"), F.lit(1.0).alias("money"), F.lit("").alias("address"), F.lit("").alias("birthday"),
        "account").write.parquet(f"{tmp_path}/people.parquet")
    got = {r["id"]: (r["name_highlight"], r["account_highlight"]) for r in people.search_highlight(spark, str(tmp_path)).collect()}
    assert got == {"1": (RED.format("xxxpeazioyyyy") + "_a", None), "2": (RED.format("XPEAZIO") + " b", RED.format("APeazioB") + ", c"),
                   "3": (RED.format("peazoi"), None)}
    page = people.search_ranked_page(spark, str(tmp_path)).collect()
    assert [(r["id"], r["rank"]) for r in page] == [("2", 1), ("1", 2), ("3", 3)]


def test_entity_search_by_hand(spark, sf001):
    got = logs.entity_search(spark, sf001).collect()
    assert [r["id"] for r in got] == sorted({r["id"] for r in got})
    assert all(r["entity_id"].lower() in ("e0000001", "e0000319") for r in got)


def test_local_session_without_checkpoint_folder(tmp_path):
    code = ("from quarry.session import local_session, materialize\n"
            "s = local_session(1, 1)\nassert not s.conf.get('spark.checkpoint.dir', None)\n"
            "assert materialize(s.range(3), 'rows').count() == 3")
    # An empty configuration folder, so that no default names a checkpoint folder.
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
