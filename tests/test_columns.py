"""Column functions: dates, distances, rounding, wildcards, JSON checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import parse_mixed_timestamp, utc_date
from quarry.functions.documents import parse_documents
from quarry.functions.geo import arc_distance_m, plane_distance_m, round_half_down
from quarry.operators.filters import wildcard

UTC = dt.timezone.utc


def test_mixed_dates(spark):
    rows = [("2013-01-12T09:31:06.692Z",), ("1963-08-26T11:25:31+08:00",), (" 1999-02-07 ",),
            ("1709658801286",), ("unknown",), ("",), ("   ",), (None,), ("1999-13-07",), ("1999-02-00",),
            ("2024-03-11T22:50:23",)]
    df = spark.createDataFrame(rows, "s string").select(parse_mixed_timestamp("s").alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got[0] == dt.datetime(2013, 1, 12, 9, 31, 6, 692000)
    assert got[1] == dt.datetime(1963, 8, 26, 3, 25, 31)
    assert got[2] == dt.datetime(1999, 2, 7)
    assert got[3] == dt.datetime(2024, 3, 5, 17, 13, 21, 286000)
    assert got[4:] == [None] * 7


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        d = df.select(utc_date(F.col("t") + F.expr("INTERVAL 0 SECONDS")).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d in (dt.date(2024, 3, 10), dt.date(2024, 3, 11))


@pytest.mark.parametrize("off,arc,plane", [(0, 0.0, 0.0), (0.00001, 1.401, 1.401), (0.00057, 79.871, 79.871),
                                           (0.00058, 81.272, 81.272), (10, 1359814.881, 1362410.641),
                                           (12, 1620776.354, 1625362.868)])
def test_distances(spark, off, arc, plane):
    lat, lon = 39.929986, 116.395645
    r = spark.range(1).select(arc_distance_m(lat, lon, lat + off, lon + off).alias("a"),
                              plane_distance_m(lat, lon, lat + off, lon + off).alias("p")).first()
    assert r["a"] == pytest.approx(arc, abs=1e-3)
    assert r["p"] == pytest.approx(plane, abs=1e-3)


def test_dateline_wraps(spark):
    r = spark.range(1).select(arc_distance_m(0.0, 179.9999, 0.0, -179.9999).alias("a")).first()
    assert r["a"] < 30


def test_round_half_down(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (2.51,), (0.0,), (2.49,)], "d double")
    assert [r[0] for r in df.select(round_half_down(F.col("d"))).collect()] == [2, 3, 3, 0, 2]


def test_wildcard_keeps_percent_and_underscore_literal(spark):
    # Names made up for the test.
    df = spark.createDataFrame([("a%0x",), ("a%00",), ("ab0x",), ("%0",), ("x_%0y",), (None,)], "name string")
    got = [r[0] for r in df.where(wildcard("name", "*%0?")).collect()]
    assert got == ["a%0x", "a%00", "x_%0y"]


def test_json_line_checks(spark):
    # Import lines made up for the test, including broken ones.
    rows = [('{"id": "a", "age": 31, "money": 5, "name": null}',), ('{"id": "b", "age": "31"}',),
            ('{"id": "c", "age": 31.5}',), (' {"id": "d", "extra": [1]} ',), ('{"id": "',), ("",),
            ('{"id": ""}',), ('{"id": 7}',), ('{"name": "x"}',), ('[1, 2]',), ('{"id": "e", "name": 12}',)]
    df = parse_documents(spark.createDataFrame(rows, "body string"), "body", prefix="d_")
    got = [(r["d__valid"], r["d_id"], r["d_age"]) for r in df.collect()]
    assert [g[0] for g in got] == [True, False, False, True, False, False, False, False, False, False, False]
    assert got[0][2] == 31


@pytest.mark.parametrize("text", ["\t2001-02-03T04:05:06Z\n", "2001-02-03T12:05:06+0800", " 2001-02-03T12:05:06+08\r\n",
                                  "2001-02-03T00:35:06.000-03:30", "981173106000\x0b"])
def test_dates_in_white_space_and_with_short_offsets(spark, text):
    parsed = spark.createDataFrame([(text,)], "t string").select(F.unix_seconds(parse_mixed_timestamp("t")).alias("s"))
    assert parsed.first()["s"] == 981173106
