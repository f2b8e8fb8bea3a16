"""Scores, phrase windows, fuzzy distances and highlighting on small
documents built here.  Filler words are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import HIGHLIGHT_POST, HIGHLIGHT_PRE, highlight_terms
from quarry.operators import ranking


def _doc(n_tokens, placements):
    words = [f"w{i}" for i in range(n_tokens)]
    for pos, word in placements.items():
        words[pos] = word
    return " ".join(words)


DOC2 = _doc(8, {2: "java"})
DOC5 = _doc(16, {14: "java", 0: "spark", 15: "spark"})


def _docs(spark, rows):
    return spark.createDataFrame(rows, "id string, content string")


def _scores(df):
    return {r["id"]: r for r in df.collect()}


def test_bm25_and_phrase_single_document(spark):
    s = _scores(ranking.search(spark, _docs(spark, [("5", DOC5)]), "id", "content", "java spark", slop=50))
    assert s["5"]["match"] == pytest.approx(0.683245, abs=1e-6)
    assert s["5"]["score"] == pytest.approx(1.258609, abs=1e-6)


def test_bm25_and_phrase_two_documents(spark):
    docs = _docs(spark, [("2", DOC2), ("5", DOC5)])
    s = _scores(ranking.search(spark, docs, "id", "content", "java spark", slop=50))
    assert s["5"]["match"] == pytest.approx(1.031828, abs=1e-6)
    assert s["5"]["score"] == pytest.approx(1.802240, abs=1e-6)
    assert s["2"]["match"] == pytest.approx(0.211109, abs=1e-6)
    assert s["2"]["score"] == pytest.approx(0.211109, abs=1e-6)


@pytest.mark.parametrize("text,least", [("java spark", 0), ("java x spark", 1), ("spark java", 2)])
def test_least_slop(spark, text, least):
    p = ranking.phrase_hits(spark, _docs(spark, [("a", text)]), "id", "content", "java spark", 5).collect()
    assert p[0]["least_slop"] == least


def test_repeated_phrase_needs_two_occurrences(spark):
    docs = _docs(spark, [("one", "a java b"), ("two", "java java c")])
    p = {r["id"]: r for r in ranking.phrase_hits(spark, docs, "id", "content", "java java", 0).collect()}
    assert "one" not in p and p["two"]["phrase_freq"] == 1.0


def test_null_and_empty_text_match_nothing(spark):
    docs = _docs(spark, [("n", None), ("e", ""), ("j", "Java!")])
    ids = {r["id"] for r in ranking.search(spark, docs, "id", "content", "java").collect()}
    assert ids == {"j"}
    assert ranking.search(spark, docs, "id", "content", "  !! ").count() == 0


def _brute_windows(positions, n_slots, slop):
    """Reference for the sloppy-phrase rule, by enumeration of every
    occurrence shift (for distinct query terms)."""
    shifts = {j: sorted(p - j for p in positions[j]) for j in range(n_slots)}
    all_hi = sorted({s for j in shifts for s in shifts[j]})
    best = {}
    for hi in all_hi:
        lasts = []
        for j in range(n_slots):
            c = [s for s in shifts[j] if s <= hi]
            if not c:
                break
            lasts.append(max(c))
        else:
            lo = min(lasts)
            best[lo] = min(best.get(lo, hi), hi)
    ws = [hi - lo for lo, hi in best.items() if hi - lo <= slop]
    return (sum(1 / (1 + w) for w in ws), min(ws)) if ws else None


def test_sloppy_phrase_matches_enumeration(spark):
    rnd = random.Random(7)
    vocab = ["a", "b", "c", "x", "y"]
    rows = []
    for i in range(300):
        rows.append((str(i), " ".join(rnd.choice(vocab) for _ in range(rnd.randint(1, 25)))))
    docs = _docs(spark, rows)
    got = {r["id"]: (r["phrase_freq"], r["least_slop"])
           for r in ranking.phrase_hits(spark, docs, "id", "content", "a b c", 4).collect()}
    for doc_id, text in rows:
        toks = text.split()
        positions = {j: [i for i, t in enumerate(toks) if t == term] for j, term in enumerate(["a", "b", "c"])}
        want = _brute_windows(positions, 3, 4)
        if want is None:
            assert doc_id not in got
        else:
            assert got[doc_id][0] == pytest.approx(want[0]) and got[doc_id][1] == want[1]


def _osa(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def test_swap_aware_distance_against_osa(spark):
    rnd = random.Random(3)
    q = "spark"
    words = set()
    for _ in range(400):
        w = list(q)
        for _ in range(rnd.randint(0, 2)):
            op = rnd.choice("sidt")
            i = rnd.randrange(len(w))
            if op == "s":
                w[i] = rnd.choice("abkprs")
            elif op == "i":
                w.insert(i, rnd.choice("abkprs"))
            elif op == "d" and len(w) > 1:
                del w[i]
            elif op == "t" and i < len(w) - 1:
                w[i], w[i + 1] = w[i + 1], w[i]
        words.add("".join(w))
    df = spark.createDataFrame([(w,) for w in sorted(words)], "term string")
    got = {r["term"]: r["d"] for r in df.select("term", ranking.swap_edit_distance(F.col("term"), q, 2).alias("d")).collect()}
    for w in words:
        o = _osa(q, w)
        if o <= 1:
            assert got[w] == o, w
        else:
            assert got[w] <= o


def test_fuzzy_expansions_swap_counts_one(spark):
    vocab = spark.createDataFrame([("spark",), ("spork",), ("park",), ("sparkle",), ("sprk",)], "term string")
    exp = {r["term"]: r["edits"] for r in ranking.fuzzy_expansions(vocab, ["sprak"], 50).collect()}
    assert exp["spark"] == 1 and exp["sprk"] == 1
    assert "sparkle" not in exp and "spork" not in exp  # two edits, but 'sprak' allows one


def test_highlight_keeps_case_and_skips_longer_tokens(spark):
    df = spark.createDataFrame([("Java and javascript, JAVA.",), ("nothing here",), (None,)], "t string")
    out = [r[0] for r in df.select(highlight_terms("t", F.array(F.lit("java")))).collect()]
    assert out[0] == f"{HIGHLIGHT_PRE}Java{HIGHLIGHT_POST} and javascript, {HIGHLIGHT_PRE}JAVA{HIGHLIGHT_POST}."
    assert out[1] is None and out[2] is None


def test_han_characters_are_single_tokens(spark):
    df = spark.createDataFrame([("a", "程序员Java书")], "id string, content string")
    toks = [r["term"] for r in ranking.token_table(df, "id", "content").orderBy("pos").collect()]
    assert toks == ["程", "序", "员", "java", "书"]


def test_multi_match_options(spark):
    # Titles and subtitles made up for the test.
    docs = spark.createDataFrame([("1", "spark java", "nothing"), ("2", "spark", "java"), ("3", "sprak", "x")],
                                 "id string, title string, sub string")
    both = {r["id"] for r in ranking.multi_match(spark, docs, "id", ["title", "sub"], "java spark",
                                                 require_all=True).collect()}
    assert both == {"1"}
    fz = {r["id"]: r["best_field"] for r in ranking.multi_match(spark, docs, "id", ["title", "sub"], "spark",
                                                                fuzzy=True).collect()}
    assert fz == {"1": "title", "2": "title", "3": "title"}


def test_single_token_phrase_equals_fold(spark):
    # One-token queries skip the window fold: every occurrence is a window of
    # width 0, so the phrase frequency is the term frequency.  The general
    # fold must agree, for a batch of queries as for a literal one.
    docs = _docs(spark, [("a", "java x java java"), ("b", "x y"), ("c", "java"), ("d", None)])
    got = _scores(ranking.search(spark, docs, "id", "content", "Java", slop=50))
    folded = _scores(ranking.phrase_hits(spark, docs, "id", "content", "java", 50))
    assert set(got) == set(folded) == {"a", "c"}
    for k in got:
        assert got[k]["phrase_freq"] == folded[k]["phrase_freq"]
        assert got[k]["least_slop"] == folded[k]["least_slop"] == 0
    assert got["a"]["phrase_freq"] == 3.0
    queries = spark.createDataFrame([(1, "java"), (2, "java x"), (3, "")], "qid long, text string")
    batch = ranking.rank(docs, "id", "content", ranking.query_table(queries, "qid", "text"), slop=50)
    rows = {(r["qid"], r["id"]): r for r in batch.collect()}
    assert rows[(1, "a")]["phrase_freq"] == 3.0 and rows[(1, "a")]["least_slop"] == 0
    assert rows[(2, "b")]["phrase_freq"] is None
    assert rows[(2, "a")]["least_slop"] == 0
    assert not any(q == 3 for q, _ in rows)
