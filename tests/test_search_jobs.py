"""Search jobs without reference SQL, checked by brute force or by laws."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.documents import PEOPLE_DDL
from quarry.operators import ranking
from quarry.plans import articles, people, products
from quarry.session import read_table
from quarry.sources.catalog import register_alias


def test_batch_search_equals_single_searches(spark, sf001):
    batch = articles.search_batch(spark, sf001)
    got = {}
    for r in batch.collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["id"], round(r["score"], 9)))
    reqs = read_table(spark, sf001, "search_requests").collect()
    a = read_table(spark, sf001, "articles")
    checked = 0
    for q in reqs[:6]:
        if not q["query_text"] or not ranking.literal_tokens(spark, q["query_text"]):
            assert q["request_id"] not in got
            continue
        hits = ranking.search(spark, a, "id", "content", q["query_text"], slop=50)
        top = hits.orderBy(F.desc("score"), "id").limit(10).collect()
        want = [(i + 1, r["id"], round(r["score"], 9)) for i, r in enumerate(top)]
        assert sorted(got.get(q["request_id"], [])) == want
        checked += 1
    assert checked > 0


def test_rescore_only_changes_window(spark, sf001):
    out = {r["id"]: r for r in products.rescore(spark, sf001).collect()}
    p = read_table(spark, sf001, "products")
    base = {r["id"]: r["match"] for r in ranking.search(spark, p, "id", "product_name", "COLUT VH5519").collect()}
    assert set(out) == set(base)
    window = sorted(base, key=lambda k: (-base[k], k))[:10]
    assert {k for k, r in out.items() if r["rescored"]} == set(window)
    for k, r in out.items():
        if k not in window:
            assert r["score"] == pytest.approx(base[k])
        else:
            assert r["score"] >= base[k] - 1e-12


def test_alias_follows_replaced_table(spark):
    spark.createDataFrame([("a", None, 1, None, None, None, None)], PEOPLE_DDL).createOrReplaceTempView("people")
    alias = register_alias(spark, "people_alias", "people")
    assert [r["id"] for r in alias.collect()] == ["a"]
    spark.createDataFrame([("b", None, 2, None, None, None, None)], PEOPLE_DDL).createOrReplaceTempView("people")
    assert [r["id"] for r in spark.table("people_alias").collect()] == ["b"]


def test_highlight_search_rows(spark, sf001):
    out = people.search_highlight(spark, sf001).collect()
    assert out
    for r in out:
        for h in (r["name_highlight"], r["account_highlight"]):
            if h is not None:
                assert '<span style="color:red">' in h


def test_fuzzy_term_edits(spark, sf001):
    out = products.fuzzy_name_term(spark, sf001).collect()
    assert out and all(0 <= r["edits"] <= 2 for r in out)
    names = {r["id"]: r["product_name"] for r in read_table(spark, sf001, "products").collect()}
    for r in out:
        toks = ranking.literal_tokens(spark, names[r["id"]])
        assert any(abs(len(t) - 6) <= 2 for t in toks)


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
    return d[-1][-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,lo_day,hi_day", [("timeout retry", "2024-03-05", "2024-03-20"),
                                                 ("coreah shabamios", "2024-03-01", "2024-03-31")])
def test_compound_search_brute_force(spark, data_root, scale, query, lo_day, hi_day):
    from quarry.functions.dates import parse_mixed_timestamp
    from quarry.plans import logs

    base = f"{data_root}/{scale}"
    raw = read_table(spark, base, "logs").dropDuplicates(["id"]).select(
        "id", "status", "content", parse_mixed_timestamp("fields_timestamp").alias("t"), "fields")
    import regex

    analyzer = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)

    def toks_of(text):
        return analyzer.findall(text.lower()) if text else []

    q = toks_of(query)
    ent = set(toks_of("java 程序员 书 推荐"))
    import datetime as dt
    lo = dt.datetime.fromisoformat(lo_day)
    hi = dt.datetime.fromisoformat(hi_day) + dt.timedelta(days=1)
    want = []
    for r in raw.collect():
        f = r["fields"]
        if r["status"] != 4 or r["t"] is None or not (lo <= r["t"] < hi) or f is None:
            continue
        if len(ent & set(toks_of(f["entity_name"]))) < 3:
            continue
        toks = set(toks_of(r["content"]))
        if any(_osa(c, w) <= (0 if len(w) <= 2 else 1 if len(w) <= 5 else 2) for c in toks for w in q):
            want.append((r["id"], f["port"], f["entity_id"], f["message"]))
    got = sorted(tuple(r) for r in logs.compound_search(spark, base, query, lo_day, hi_day).collect())
    assert got == sorted(want)[:100]
    if query.startswith("coreah"):
        assert got
    empty = logs.compound_search(spark, base, q="")
    assert [r["id"] for r in empty.collect()] == sorted({r["id"] for r in raw.collect()})[:100]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fuzzy_titles_brute_force(spark, data_root, scale):
    import math
    from collections import Counter

    import regex

    base = f"{data_root}/{scale}"
    analyzer = regex.compile(r"\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)
    rows = read_table(spark, base, "articles").select("id", "title").collect()
    toks = {r["id"]: analyzer.findall(r["title"].lower()) if r["title"] else [] for r in rows}
    docs = {k: v for k, v in toks.items() if v}
    n = len(docs)
    avg = sum(len(v) for v in docs.values()) / n
    df = Counter(t for v in docs.values() for t in set(v))
    vocab = sorted(df)
    want = {}
    for q in ["sprak", "serach"]:
        k = 0 if len(q) <= 2 else 1 if len(q) <= 5 else 2
        cands = sorted(((_osa(q, t), t) for t in vocab if _osa(q, t) <= k))[:50]
        for doc, v in docs.items():
            c = Counter(v)
            best = None
            for e, t in cands:
                if t in c:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s = idf * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(v) / avg))
                    s *= 1 - e / min(len(q), len(t))
                    best = s if best is None else max(best, s)
            if best is not None:
                want[doc] = want.get(doc, 0.0) + best
    got = {r["id"]: r["score"] for r in articles.fuzzy_titles(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)
