"""Geo-distance search on latitude/longitude columns.

Single-point searches add a bounding box on the raw columns (pushed to the
Parquet reader) before the exact distance.  Many-origin searches join origins
to points through grid cells at least one radius wide: each origin lists the
cells its circle can touch, points carry their own cell, and the equi-join on
the cell replaces any pairing of all origins with all points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.geo import (EARTH_RADIUS_M, M_PER_DEG, arc_distance_m, bounding_box, plane_distance_m,
                                  round_half_down, valid_point)
from quarry.operators.groups import connected
from quarry.operators.paging import global_rank, top_k, top_k_per_group
from quarry.session import materialize

ARC = "arc"
PLANE = "plane"


def _dist(kind: str, lat1, lon1, lat2, lon2):
    return arc_distance_m(lat1, lon1, lat2, lon2) if kind == ARC else plane_distance_m(lat1, lon1, lat2, lon2)


def with_distance(points: DataFrame, lat: float, lon: float, kind: str = ARC,
                  max_m: float | None = None, min_m: float | None = None) -> DataFrame:
    """Valid points with ``distance`` (unrounded metres) to (lat, lon),
    optionally limited to min_m <= distance <= max_m (both inclusive)."""
    p = points.where(valid_point("lat", "lon"))
    if max_m is not None:
        p = p.where(bounding_box(lat, lon, max_m))
    p = p.withColumn("distance", _dist(kind, F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")))
    if max_m is not None:
        p = p.where(F.col("distance") <= max_m)
    if min_m is not None:
        p = p.where(F.col("distance") >= min_m)
    return p


def geo_sort(points: DataFrame, lat: float, lon: float, id_col: str = "id", kind: str = ARC) -> DataFrame:
    """Every valid point with distance, whole metres and rank by (distance, id)."""
    d = with_distance(points, lat, lon, kind).withColumn("distance_m", round_half_down(F.col("distance")))
    return global_rank(d, [F.col("distance").asc(), F.col(id_col).asc()])


def nearby(points: DataFrame, lat: float, lon: float, radius_m: float = 80.0, size: int = 1000,
           id_col: str = "id", kind: str = ARC) -> DataFrame:
    """Up to `size` points within `radius_m`, nearest first (ties by id),
    with whole-metre distances and rank."""
    d = with_distance(points, lat, lon, kind, max_m=radius_m)
    return (top_k(d, [F.col("distance").asc(), F.col(id_col).asc()], size)
            .withColumn("distance_m", round_half_down(F.col("distance"))))


def _cells(radius_m: float) -> tuple[float, int]:
    """Cell edge in degrees (at least the radius in latitude degrees) and
    the number of longitude cells around the globe."""
    raw = max(radius_m / M_PER_DEG * 1.0001, 1e-6)
    n_lon = max(1, int(math.floor(360.0 / raw)))
    # The edge divides 360 exactly, so cell numbers wrap cleanly at the date line.
    return 360.0 / n_lon, n_lon


def _point_cells(points: DataFrame, edge: float, n_lon: int) -> DataFrame:
    return (points.withColumn("_cy", F.floor(F.col("lat") / edge))
            .withColumn("_cx", F.pmod(F.floor((F.col("lon") + 180.0) / edge), F.lit(n_lon))))


def _origin_cells(origins: DataFrame, edge: float, n_lon: int, radius_deg: float) -> DataFrame:
    """Explode each origin into the cells its circle (with margin) can reach.
    Origins whose box holds a pole or spans every longitude get ``_cx`` null
    and are matched on the latitude band alone."""
    olat, olon = F.col("_olat"), F.col("_olon")
    lat_lo, lat_hi = olat - radius_deg, olat + radius_deg
    cos_min = F.least(F.cos(F.radians(F.greatest(F.least(lat_lo, F.lit(90.0)), F.lit(-90.0)))),
                      F.cos(F.radians(F.greatest(F.least(lat_hi, F.lit(90.0)), F.lit(-90.0)))))
    dlon = F.when((lat_lo > -90.0) & (lat_hi < 90.0) & (cos_min > 1e-9), F.lit(radius_deg) / cos_min)
    wide = dlon.isNull() | (dlon >= 180.0) | ((dlon * 2 / edge) > 4096)
    ys = F.sequence(F.floor(lat_lo / edge), F.floor(lat_hi / edge))
    xs = F.sequence(F.floor((olon - dlon + 180.0) / edge), F.floor((olon + dlon + 180.0) / edge))
    o = origins.withColumn("_cy", F.explode(ys))
    return o.withColumn("_cx", F.when(wide, F.array(F.lit(None).cast("bigint")))
                        .otherwise(F.transform(xs, lambda x: F.pmod(x, F.lit(n_lon))))) \
            .withColumn("_cx", F.explode("_cx"))


def radius_join(origins: DataFrame, points: DataFrame, radius_m: float, kind: str = ARC) -> DataFrame:
    """All (origin, point) pairs within `radius_m` (inclusive), with
    ``distance``.  `origins` needs columns _olat/_olon; `points` lat/lon.
    Invalid coordinates on either side never match."""
    edge, n_lon = _cells(radius_m)
    radius_deg = radius_m / M_PER_DEG * 1.0001 + 1e-9
    pts = _point_cells(points.where(valid_point("lat", "lon")), edge, n_lon)
    org = _origin_cells(origins.where(valid_point("_olat", "_olon")), edge, n_lon, radius_deg)
    narrow = org.where(F.col("_cx").isNotNull()).join(pts, ["_cy", "_cx"])
    wide = org.where(F.col("_cx").isNull()).drop("_cx").join(pts.drop("_cx"), ["_cy"])
    pairs = narrow.drop("_cy", "_cx").unionByName(wide.drop("_cy"))
    return (pairs.withColumn("distance", _dist(kind, F.col("_olat"), F.col("_olon"), F.col("lat"), F.col("lon")))
            .where(F.col("distance") <= radius_m))


def nearby_batch(origins: DataFrame, points: DataFrame, origin_id: str, point_id: str,
                 radius_m: float, size: int, kind: str = ARC) -> DataFrame:
    """For every origin, up to `size` points within `radius_m`, nearest
    first (ties by point id), with rank and whole-metre distance.  Top-k
    per origin is salted, so an origin with very many neighbours is split."""
    pairs = radius_join(origins, points, radius_m, kind)
    ranked = top_k_per_group(pairs, [origin_id], [F.col("distance").asc(), F.col(point_id).asc()], size,
                             tiebreak_cols=[point_id])
    return ranked.withColumn("distance_m", round_half_down(F.col("distance")))


def nearest_join(points: DataFrame, places: DataFrame, point_id: str, place_id: str, reach_m: float,
                 first_m: float = 20_000.0, kind: str = PLANE) -> DataFrame:
    """(point_id, place_id, distance) of the nearest place to every point, up to
    `reach_m` away; ties go to the smaller place_id.

    The search goes outwards: points with a place within `first_m` are settled by
    the places in that circle, only the others look four times as far, and so on.
    So each point meets about the places near it and not all in reach.  Both
    tables need columns lat and lon; invalid positions take no part.
    """
    left = points.where(valid_point("lat", "lon")).select(F.col(point_id).alias("_point"), "lat", "lon")
    origins = places.select(F.col(place_id).alias("_place"), F.col("lat").alias("_olat"), F.col("lon").alias("_olon"))
    found, radius = None, min(first_m, reach_m)
    while True:
        pairs = radius_join(origins, left, radius, kind)
        best = materialize(pairs.groupBy("_point").agg(F.min(F.struct("distance", "_place")).alias("_best")), "nearest")
        found = best if found is None else found.unionByName(best)
        if radius >= reach_m:
            break
        left = materialize(left.join(best, "_point", "left_anti"), "not-near")
        radius = min(4 * radius, reach_m)
    return found.select(F.col("_point").alias(point_id), F.col("_best._place").alias(place_id), "_best.distance")


def _beyond(low, high, other_low, other_high):
    """Squared gap between two boxes, each given by its least and greatest corner."""
    gaps = [F.greatest(other_low[a] - high[a], low[a] - other_high[a], F.lit(0.0)) for a in "xyz"]
    return gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]


def groups_within(points: DataFrame, reach_m: float, point_id: str = "id") -> DataFrame:
    """(point_id, group_id, members): the groups of points that are linked, directly
    or through others, by steps of at most `reach_m` (inclusive, great circle).

    group_id is the smallest point_id of the group.  Points without a valid position
    take no part.

    The sphere is cut into cubes small enough that all points of one are linked, so
    whole cubes are joined and not points, and poles and the date line need no care.
    Neighbouring cubes are first compared by their outermost points.  Single points
    are compared only between cubes that are near each other and not yet in one
    group, and only those within reach of the other cube's points: in crowded places,
    where most pairs would be, the cubes are in one group by then.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(min(reach_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    # Margins cover rounding; the arc distance decides in the end.
    edge, wide = chord / math.sqrt(3) * 0.9999, (chord * 1.0001 + 1e-3) ** 2
    lat, lon = F.radians("lat"), F.radians("lon")
    xyz = F.struct((F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("y"),
                   (F.sin(lat) * EARTH_RADIUS_M).alias("z"))
    placed = (points.where(valid_point("lat", "lon")).select(F.col(point_id).alias("point"), "lat", "lon", xyz.alias("at"))
              .withColumn("cube", F.struct(*[F.floor(F.col(f"at.{a}") / edge).alias(a) for a in "xyz"])))
    spot = F.struct("lat", "lon")
    outer = [pick(spot, F.col(f"at.{a}")) for a in "xyz" for pick in (F.min_by, F.max_by)]
    cubes = materialize(placed.groupBy("cube").agg(
        F.min("point").alias("node"), F.count("*").alias("n"), F.array_distinct(F.array(*outer)).alias("outer"),
        F.struct(*[F.min(f"at.{a}").alias(a) for a in "xyz"]).alias("low"),
        F.struct(*[F.max(f"at.{a}").alias(a) for a in "xyz"]).alias("high")), "cubes")

    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    around = F.array(*[F.struct(*[(F.col(f"cube.{a}") + d).alias(a) for a, d in zip("xyz", step)]) for step in steps])
    mine = cubes.select(F.struct("node", "cube", "outer", "low", "high").alias("a"), F.explode(around).alias("cube"))
    pairs = mine.join(cubes.select("cube", F.struct("node", "cube", "outer", "low", "high").alias("b")), "cube").select("a", "b")
    pairs = pairs.where(_beyond(F.col("a.low"), F.col("a.high"), F.col("b.low"), F.col("b.high")) <= wide)
    touching = F.exists("a.outer", lambda p: F.exists("b.outer", lambda q: arc_distance_m(
        p["lat"], p["lon"], q["lat"], q["lon"]) <= reach_m))
    pairs = materialize(pairs.withColumn("linked", touching), "near-cubes")
    links = pairs.where("linked").select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    roots = connected(links)

    def root_of(df: DataFrame, node: str, name: str) -> DataFrame:
        named = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        return df.join(named, F.col(node) == F.col("_node"), "left").withColumn(name, F.coalesce("_root", F.col(node))).drop("_node", "_root")

    apart = root_of(root_of(pairs.where("not linked"), "a.node", "ra"), "b.node", "rb").where("ra != rb")

    def facing(own: str, other: str) -> DataFrame:
        """The different positions of one cube of each pair within reach of the other cube's points."""
        near = _beyond(F.col("at"), F.col("at"), F.col(f"{other}.low"), F.col(f"{other}.high")) <= wide
        sides = apart.select(F.col(f"{own}.cube").alias("cube"), "a", "b")
        return (placed.join(sides, "cube").where(near)
                .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("lat").alias(f"{own}_lat"), F.col("lon").alias(f"{own}_lon"))
                .distinct())

    met = (facing("a", "b").join(facing("b", "a"), ["a", "b"])
           .where(arc_distance_m("a_lat", "a_lon", "b_lat", "b_lon") <= reach_m).select("a", "b").distinct())
    # The stars found so far stand for all links between them.
    roots = connected(met.union(roots))
    grouped = materialize(root_of(cubes.select("cube", "node", "n"), "node", "group_id"), "cube-groups")
    sizes = grouped.groupBy("group_id").agg(F.sum("n").alias("members"))
    return (placed.select("point", "cube").join(grouped.select("cube", "group_id"), "cube").join(sizes, "group_id")
            .select(F.col("point").alias(point_id), "group_id", "members"))
