"""Ranks, pages and per-group top-k against plain Python sorting."""

import random

from pyspark.sql import functions as F

from quarry.operators.paging import global_rank, paginate, top_k_per_group


def _rows(n, seed=11):
    rnd = random.Random(seed)
    # Few distinct values and some nulls, so ties and null ordering matter.
    return [(i, rnd.choice([None, 1.5, 2.0, 3.25, -1.0]), rnd.choice(["a", "b", "c"])) for i in range(n)]


def test_global_rank_matches_sort(spark):
    rows = _rows(20000)
    df = spark.createDataFrame(rows, "id long, v double, g string").repartition(13)
    got = {r["id"]: r["rank"] for r in global_rank(df, [F.col("v").desc_nulls_last(), F.col("id").asc()]).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_pages_concatenate(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "id long, v double, g string")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    pages = []
    for start in range(0, 500, 64):
        pages += [(r["ordinal"], r["id"]) for r in paginate(df, order, start, 64).collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert sorted(pages) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_top_k_per_group_with_hot_group(spark):
    rows = _rows(6000)
    rows += [(100000 + i, float(i % 7), "hot") for i in range(20000)]
    df = spark.createDataFrame(rows, "id long, v double, g string")
    got = {(r["g"], r["rank"]): r["id"] for r in
           top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], 5,
                           tiebreak_cols=["id"]).collect()}
    for g in {"a", "b", "c", "hot"}:
        grp = sorted((r for r in rows if r[2] == g), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:5]
        assert [got[(g, k + 1)] for k in range(5)] == [r[0] for r in grp]


def test_deep_page_uses_whole_table_rank(spark, monkeypatch):
    import quarry.operators.paging as paging

    rows = _rows(3000)
    df = spark.createDataFrame(rows, "id long, v double, g string")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    shallow = [(r["ordinal"], r["id"]) for r in paginate(df, order, 2500, 100).collect()]
    monkeypatch.setattr(paging, "DEEP_PAGE_ROWS", 10)
    deep = [(r["ordinal"], r["id"]) for r in paginate(df, order, 2500, 100).collect()]
    assert sorted(shallow) == sorted(deep) and len(deep) == 100
