"""Geo jobs over located people, areas and logged search positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import arc_distance_m, round_half_down, valid_point
from quarry.operators import geo
from quarry.operators.paging import top_k_per_group
from quarry.plans.sqltext import VALID_POINT, arc_sql, plane_sql
from quarry.session import read_table

CENTER = (39.929986, 116.395645)


def _locations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "locations").select("id", "name", "lat", "lon")


def distance_to_center(spark: SparkSession, base: str) -> DataFrame:
    """Whole-metre distance of every valid location to the centre point."""
    p = _locations(spark, base).where(valid_point("lat", "lon"))
    d = arc_distance_m(F.lit(CENTER[0]), F.lit(CENTER[1]), F.col("lat"), F.col("lon"))
    return p.select("id", round_half_down(d).alias("distance_m"))


def within_5km(spark: SparkSession, base: str) -> DataFrame:
    """Locations within 5 km (great circle) of the centre."""
    return geo.with_distance(_locations(spark, base), *CENTER, kind=geo.ARC, max_m=5000.0).select("id", "distance")


def within_1500km_plane(spark: SparkSession, base: str) -> DataFrame:
    """Locations within 1,500 km of the centre by the flat approximation."""
    return geo.with_distance(_locations(spark, base), *CENTER, kind=geo.PLANE, max_m=1_500_000.0) \
        .select("id", "distance")


def ring_1_to_100m(spark: SparkSession, base: str) -> DataFrame:
    """Locations from 1 m to 100 m of the centre, both inclusive."""
    return geo.with_distance(_locations(spark, base), *CENTER, kind=geo.ARC, max_m=100.0, min_m=1.0) \
        .select("id", "distance")


def by_distance(spark: SparkSession, base: str) -> DataFrame:
    """Every valid location ranked by distance to the centre, ties by id."""
    return geo.geo_sort(_locations(spark, base), *CENTER).select("id", "distance", "distance_m", "rank")


def nearby_people(spark: SparkSession, base: str) -> DataFrame:
    """Up to 1,000 people within 80 m of the centre, nearest first."""
    n = geo.nearby(_locations(spark, base), *CENTER, radius_m=80.0, size=1000)
    return n.select("id", "name", "lat", "lon", "distance_m", "rank")


def _request_origins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_requests").select(
        "request_id", F.col("lat").alias("_olat"), F.col("lon").alias("_olon"))


def nearby_people_per_request(spark: SparkSession, base: str) -> DataFrame:
    """People nearby (80 m, at most 1,000) for every request with a position."""
    out = geo.nearby_batch(_request_origins(spark, base), _locations(spark, base), "request_id", "id", 80.0, 1000)
    return out.select("request_id", "id", "distance_m", F.col("rank").cast("int"))


def nearest_areas(spark: SparkSession, base: str) -> DataFrame:
    """The twenty nearest areas within 1,500 km (plane distance) per request."""
    areas = read_table(spark, base, "areas").select("area_id", "complete_path", "lat", "lon")
    pairs = geo.radius_join(_request_origins(spark, base), areas, 1_500_000.0, kind=geo.PLANE)
    top = top_k_per_group(pairs, ["request_id"], [F.col("distance").asc(), F.col("area_id").asc()], 20,
                          tiebreak_cols=["area_id"])
    return top.select("request_id", "area_id", "complete_path", round_half_down(F.col("distance")).alias("distance_m"),
                      F.col("rank").cast("int"))


def people_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of every located person: people at most 80 m apart, directly or
    through others, with the number of people in it."""
    return geo.groups_within(_locations(spark, base), 80.0).withColumnRenamed("members", "people")


def people_per_area(spark: SparkSession, base: str) -> DataFrame:
    """Every area with the number of located people to whom it is the nearest,
    at most 1,500 km away by plane distance."""
    areas = read_table(spark, base, "areas")
    nearest = geo.nearest_join(_locations(spark, base), areas, "id", "area_id", 1_500_000.0)
    counts = nearest.groupBy("area_id").agg(F.count(F.lit(1)).alias("people"))
    return (areas.select("area_id", "complete_path").join(counts, "area_id", "left")
            .select("area_id", "complete_path", F.coalesce("people", F.lit(0).cast("long")).alias("people")))


# ------------------------------------------- reference SQL (DuckDB) ---

_C = ("39.929986", "116.395645")
_ARC = arc_sql(_C[0], _C[1], "lat", "lon")
_PLANE = plane_sql(_C[0], _C[1], "lat", "lon")
DISTANCE_TO_CENTER_SQL = f"SELECT id, ceil({_ARC} - 0.5)::BIGINT AS distance_m FROM locations WHERE {VALID_POINT}"
WITHIN_5KM_SQL = f"SELECT id, d AS distance FROM (SELECT id, {_ARC} AS d FROM locations WHERE {VALID_POINT}) WHERE d <= 5000"
WITHIN_1500KM_PLANE_SQL = (f"SELECT id, d AS distance FROM (SELECT id, {_PLANE} AS d FROM locations "
                           f"WHERE {VALID_POINT}) WHERE d <= 1500000")
RING_SQL = (f"SELECT id, d AS distance FROM (SELECT id, {_ARC} AS d FROM locations WHERE {VALID_POINT}) "
            "WHERE d BETWEEN 1 AND 100")
BY_DISTANCE_SQL = (f"SELECT id, d AS distance, ceil(d - 0.5)::BIGINT AS distance_m, "
                   f"row_number() OVER (ORDER BY d, id) AS rank FROM (SELECT id, {_ARC} AS d FROM locations "
                   f"WHERE {VALID_POINT})")
NEARBY_SQL = f"""SELECT id, name, lat, lon, ceil(d - 0.5)::BIGINT AS distance_m, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY d, id) AS rank FROM (
    SELECT id, name, lat, lon, {_ARC} AS d FROM locations WHERE {VALID_POINT}) WHERE d <= 80)
WHERE rank <= 1000"""
_RARC = arc_sql("r.lat", "r.lon", "l.lat", "l.lon")
NEARBY_PER_REQUEST_SQL = f"""SELECT request_id, id, ceil(d - 0.5)::BIGINT AS distance_m, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d, id) AS rank FROM (
    SELECT r.request_id, l.id, {_RARC} AS d FROM search_requests r, locations l
    WHERE r.lat BETWEEN -90 AND 90 AND r.lon BETWEEN -180 AND 180
      AND l.lat BETWEEN -90 AND 90 AND l.lon BETWEEN -180 AND 180) WHERE d <= 80)
WHERE rank <= 1000"""
_RPLANE = plane_sql("r.lat", "r.lon", "a.lat", "a.lon")
NEAREST_AREAS_SQL = f"""SELECT request_id, area_id, complete_path, ceil(d - 0.5)::BIGINT AS distance_m,
       rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d, area_id) AS rank FROM (
    SELECT r.request_id, a.area_id, a.complete_path, {_RPLANE} AS d FROM search_requests r, areas a
    WHERE r.lat BETWEEN -90 AND 90 AND r.lon BETWEEN -180 AND 180
      AND a.lat BETWEEN -90 AND 90 AND a.lon BETWEEN -180 AND 180) WHERE d <= 1500000)
WHERE rank <= 20"""
PEOPLE_PER_AREA_SQL = """WITH p AS (SELECT id, lat, lon FROM locations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
a AS (SELECT area_id, lat, lon FROM areas WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (SELECT p.id, a.area_id, abs(p.lon - a.lon) AS x, radians(p.lat - a.lat) AS y, cos(radians(p.lat + a.lat) / 2) AS c FROM p, a),
n AS (SELECT id, min({'d': 6371008.7714 * sqrt((radians(least(x, 360 - x)) * c) ^ 2 + y ^ 2), 'a': area_id}) AS best FROM d GROUP BY id)
SELECT a.area_id, a.complete_path, count(n.id) AS people FROM areas a
LEFT JOIN (SELECT id, best.a AS area_id FROM n WHERE best.d <= 1500000) n USING (area_id) GROUP BY ALL"""
