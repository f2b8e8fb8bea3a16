"""Laws of the search and geo operators on generated inputs."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.geo import arc_distance_m, bounding_box
from quarry.operators import ranking

WORDS = ["java", "spark", "x", "y", "stream"]


def _corpus(spark, seed, n=150):
    rnd = random.Random(seed)
    rows = [(str(i), " ".join(rnd.choice(WORDS) for _ in range(rnd.randint(0, 30))) or None) for i in range(n)]
    return spark.createDataFrame(rows, "id string, content string")


def test_more_slop_never_loses_a_hit(spark):
    docs = _corpus(spark, 5)
    prev = set()
    for slop in (0, 1, 3, 8, 50):
        ids = {r["id"] for r in ranking.phrase_hits(spark, docs, "id", "content", "java spark", slop).collect()}
        assert prev <= ids
        prev = ids


def test_proximity_and_bm25_return_the_same_ids(spark):
    docs = _corpus(spark, 6)
    a = {r["id"] for r in ranking.search(spark, docs, "id", "content", "java spark", slop=50).collect()}
    b = {r["id"] for r in ranking.search(spark, docs, "id", "content", "java spark").collect()}
    assert a == b


def test_repartitioning_changes_nothing(spark):
    docs = _corpus(spark, 7)
    one = {r["id"]: r["score"] for r in ranking.search(spark, docs.coalesce(1), "id", "content", "spark x",
                                                      slop=5).collect()}
    many = {r["id"]: r["score"] for r in ranking.search(spark, docs.repartition(7), "id", "content", "spark x",
                                                       slop=5).collect()}
    assert one.keys() == many.keys()
    assert all(math.isclose(one[k], many[k], rel_tol=1e-12) for k in one)


@settings(max_examples=25, deadline=None)
@given(lat=st.floats(-89.999, 89.999), lon=st.floats(-180, 180), radius=st.sampled_from([80.0, 5000.0, 1.5e6]))
def test_bounding_box_never_drops_a_true_hit(spark, lat, lon, radius):
    rnd = random.Random(int((lat + 90) * 1000 + (lon + 180)))
    pts = []
    for i in range(200):
        # Points scattered around the centre at up to twice the radius, wrapping longitude.
        d = radius * 2 / 111_000
        plat = max(-90.0, min(90.0, lat + rnd.uniform(-d, d)))
        plon = lon + rnd.uniform(-d * 3, d * 3)
        plon = ((plon + 180) % 360) - 180
        pts.append((i, plat, plon))
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    near = df.where(arc_distance_m(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")) <= radius)
    boxed = near.where(bounding_box(lat, lon, radius))
    assert near.count() == boxed.count()
