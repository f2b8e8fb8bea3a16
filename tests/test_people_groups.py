"""Groups of points within reach of each other against a comparison of all pairs."""

import math
import random

from quarry.functions.geo import EARTH_RADIUS_M, M_PER_DEG
from quarry.operators.geo import groups_within
from quarry.operators.groups import connected
from quarry.plans import locations


def _distance(p, q):
    a, b = math.radians(p[1]), math.radians(q[1])
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(q[2] - p[2]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _groups(points, reach):
    group = {p[0]: p[0] for p in points}
    for i, p in enumerate(points):
        for q in points[:i]:
            if _distance(p, q) <= reach and group[p[0]] != group[q[0]]:
                low, high = sorted((group[p[0]], group[q[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return sorted((k, g, sizes[g]) for k, g in group.items())


def _found(spark, rows):
    df = spark.createDataFrame(rows, "id long, lat double, lon double")
    return sorted(map(tuple, groups_within(df, 80.0).collect()))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    m = 1 / M_PER_DEG
    spots = [(rnd.uniform(0, 1500) * m, 116 + rnd.uniform(0, 1500) * m) for _ in range(250)]  # about as far apart as the reach
    spots += [(10 + 70 * i * m, 20.0) for i in range(30)]  # a chain
    spots += [(0.0, 180 - 20 * m), (0.0, -180 + 20 * m), (0.0, 180.0), (0.0, -180.0)]  # across the date line
    spots += [(90 - 30 * m, 0.0), (90 - 30 * m, 180.0), (90.0, 77.0), (-90.0, 3.0), (-90.0, -90.0)]  # around the poles
    spots += [(50.0, 50.0)] * 3
    ids = rnd.sample(range(1000), len(spots))
    rows = [(i, *spot) for i, spot in zip(ids, spots)]
    assert _found(spark, [*rows, (2000, None, 1.0), (2001, 91.5, 1.0)]) == _groups(rows, 80.0)


def test_two_crowds_meet_at_their_rims(spark):
    m = 1 / M_PER_DEG
    left = [(i, (i % 20) * 10 * m, (i // 20) * 10 * m) for i in range(400)]
    right = [(400 + i, (i % 20) * 10 * m, (190 + 79.5 + (i // 20) * 10) * m) for i in range(400)]
    assert {g for _, g, _ in _found(spark, left + right)} == {0}
    apart = [(i, lat, lon + 2 * m) for i, lat, lon in right]
    assert {g for _, g, _ in _found(spark, left + apart)} == {0, 400}


def test_no_points(spark):
    assert _found(spark, []) == []


def test_long_chains_connect(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 95: 90, 100: 90}


def test_every_located_person_is_in_one_group(spark, data_root):
    for scale in ("sf0.001", "odd"):
        points = [tuple(r) for r in spark.read.parquet(f"{data_root}/{scale}/locations.parquet").select("id", "lat", "lon").collect()
                  if r["lat"] is not None and r["lon"] is not None and abs(r["lat"]) <= 90 and abs(r["lon"]) <= 180]
        got = sorted(tuple(r) for r in locations.people_groups(spark, f"{data_root}/{scale}").collect())
        if len({p[0] for p in points}) == len(points):
            assert got == _groups(points, 80.0)
        assert len(got) == len(points)
