"""Changes to a parted table touch only the files of their parts."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import paging
from quarry.sources.parts import PartedTable

SCHEMA = StructType().add("id", "long").add("day", "date").add("app", "string")


def _day(n):
    return dt.date(2024, 1, n)


def _files(root, part):
    return set(glob.glob(f"{root}/rows/*/day={part}/*.parquet"))


def _rows(df):
    return sorted(df.collect(), key=lambda r: r["id"])


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    table = PartedTable(spark, root, SCHEMA, "day")
    table.add(spark.createDataFrame([(1, _day(1), "a"), (2, _day(1), None), (3, _day(2), "a"), (4, None, "b")], SCHEMA), "id")
    return table


def test_rows_are_added_once(spark, store):
    more = spark.createDataFrame([(5, _day(2), "b"), (3, _day(2), "a"), (6, None, "b")], SCHEMA)
    before = _files(store.root, "2024-01-02")
    assert {r["day"]: r["rows"] for r in store.add(more, "id").collect()} == {_day(2): 1, None: 1}
    assert before < _files(store.root, "2024-01-02")
    assert store.add(more, "id").count() == 0
    assert [r["id"] for r in _rows(store.read())] == [1, 2, 3, 4, 5, 6]


def test_deleting_keeps_other_parts(store):
    old, untouched = store.read(), _files(store.root, "2024-01-02") | _files(store.root, "__HIVE_DEFAULT_PARTITION__")
    gone = F.col("app") == "a"
    assert [tuple(r) for r in store.delete(gone & (F.col("day") == _day(1))).collect()] == [(_day(1), 1)]
    assert [r["id"] for r in _rows(store.read())] == [2, 3, 4]
    assert set(store.read().where("id > 2").inputFiles()) >= {f"file://{f}" for f in untouched}
    assert store.delete(gone & (F.col("day") == _day(1))).count() == 0
    assert [r["id"] for r in _rows(old)] == [1, 2, 3, 4]
    store.delete(F.lit(True))
    assert store.read().count() == 0


def test_a_stopped_write_leaves_the_table(spark, store, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_write_list", stop)
        with pytest.raises(RuntimeError):
            store.delete(F.col("id") == 1)
    assert [r["id"] for r in _rows(store.read())] == [1, 2, 3, 4]
    store.delete(F.col("id") == 1)
    assert [r["id"] for r in _rows(store.read())] == [2, 3, 4]


def test_reading_goes_on_after_any_row(spark):
    rows = [(i, None if i % 7 == 0 else i % 5) for i in range(103)]
    location = tempfile.mkdtemp(prefix="pages-", dir="/tmp") + "/saved"
    saved = paging.save_pages(spark.createDataFrame(rows, "id long, v long"), [F.col("v").asc_nulls_last(), "id"], 10, location)
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))]

    def ids(df):
        return [r["id"] for r in df.orderBy("page", "line").collect()]

    assert ids(saved) == want
    for page, line in ((1, 10), (3, 4), (11, 3)):
        at = 10 * (page - 1) + line
        assert ids(paging.rows_after(saved, page, line)) == want[at:]
        assert ids(paging.next_page(saved, page, line)) == want[at:at + 10]
    plan = paging.next_page(saved, 3, 4)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(page,3)" in plan
