"""Imports and change-log jobs on the given tables against a plain Python
reading of the same rows."""

import json
import math

import pandas as pd
import pytest

from quarry.functions.documents import PEOPLE_COLUMNS, PEOPLE_FIELDS
from quarry.sources import documents
from quarry.plans import people

TYPES = dict(PEOPLE_FIELDS)


def _compatible(field, v):
    if v is None:
        return True
    t = TYPES[field]
    if t == "string":
        return isinstance(v, str)
    if isinstance(v, bool):
        return False
    if t == "int":
        return isinstance(v, (int, float)) and float(v).is_integer() and -2**31 <= v < 2**31
    return isinstance(v, (int, float))


def _parse(text):
    """dict, or None when the text is not one JSON object."""
    if text is None:
        return None
    try:
        d = json.loads(text.strip())
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _valid_line(body):
    d = _parse(body)
    if d is None or not isinstance(d.get("id"), str) or d["id"] == "":
        return None
    if not all(_compatible(f, d[f]) for f in TYPES if f in d):
        return None
    return d


def _people_dict(base):
    p = pd.read_parquet(f"{base}/people.parquet")
    return {r["id"]: {c: (None if isinstance(r[c], float) and math.isnan(r[c]) else r[c]) for c in PEOPLE_COLUMNS}
            for r in p.to_dict("records")}


def _norm_row(r):
    out = {}
    for c in PEOPLE_COLUMNS:
        v = r[c]
        if isinstance(v, float) and math.isnan(v):
            v = None
        if c == "age" and v is not None:
            v = int(v)
        out[c] = v
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bulk_import_matches_python(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    table = _people_dict(base)
    lines = pd.read_parquet(f"{base}/people_json.parquet").sort_values("line_no")
    rejected = set()
    for r in lines.to_dict("records"):
        d = _valid_line(r["body"])
        if d is None:
            rejected.add(r["line_no"])
            continue
        table[d["id"]] = {"id": d["id"], **{f: d.get(f) for f in TYPES}}
    got = {r["id"]: _norm_row(r.asDict()) for r in people.bulk_import(spark, base).collect()}
    assert got == {k: _norm_row(v) for k, v in table.items()}
    rej = {r["line_no"] for r in people.import_rejects(spark, base).collect()}
    assert rej == rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_log_matches_python(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    table = _people_dict(base)
    log = pd.read_parquet(f"{base}/people_changes.parquet").sort_values(["batch_id", "seq"])
    outcomes = {}
    for r in log.to_dict("records"):
        k, op, patch = r["id"], r["op"], r["patch"]
        d = _parse(patch)
        bad = (patch is not None and d is None) or (d is not None and not all(
            _compatible(f, d[f]) for f in TYPES if f in d))
        if op == "delete":
            outcomes[r["change_id"]] = "deleted" if k in table else "not_found"
            table.pop(k, None)
        elif op == "index":
            if bad or d is None:
                outcomes[r["change_id"]] = "failed"
                continue
            outcomes[r["change_id"]] = "updated" if k in table else "created"
            table[k] = {"id": k, **{f: d.get(f) for f in TYPES}}
        else:
            if bad:
                outcomes[r["change_id"]] = "failed"
            elif k not in table:
                outcomes[r["change_id"]] = "not_found"
            elif not d or all(_norm_row({**table[k]})[f] == (int(v) if f == "age" and v is not None else v)
                               for f, v in d.items() if f in TYPES):
                outcomes[r["change_id"]] = "noop"
            else:
                outcomes[r["change_id"]] = "updated"
                for f, v in d.items():
                    if f in TYPES:
                        table[k][f] = v
    got = {r["id"]: _norm_row(r.asDict()) for r in people.apply_changes(spark, base).collect()}
    assert got == {k: _norm_row(v) for k, v in table.items()}
    got_o = {r["change_id"]: r["outcome"] for r in people.change_outcomes(spark, base).collect()}
    assert got_o == outcomes


def test_json_export_round_trip(spark, odd):
    from pyspark.sql import functions as F

    from quarry.functions.documents import PEOPLE_DDL
    out = people.export_json(spark, odd)
    back = spark.createDataFrame([], PEOPLE_DDL).unionByName(
        out.select(F.from_json("doc", PEOPLE_DDL).alias("d")).select("d.*"))
    src = people.match_all(spark, odd)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    for r in out.collect():
        d = json.loads(r["doc"])
        assert d["id"] == r["id"] and all(v is not None for v in d.values())


def test_append_auto_id(spark, odd):
    base_rows = people.match_all(spark, odd).collect()
    out = people.append_imported(spark, odd).collect()
    ids = [r["id"] for r in out]
    assert None not in ids and len(set(ids)) == len(ids)
    lines = pd.read_parquet(f"{odd}/people_json.parquet")
    valid = [d for d in (_valid_line(b) for b in lines["body"]) if d is not None]
    assert len(out) == len(base_rows) + len(valid)
    new_ids = set(ids) - {r["id"] for r in base_rows}
    assert len(new_ids) == len(valid)


def test_name_suffix_once(spark, odd):
    before = {r["id"]: r["name"] for r in people.match_all(spark, odd).collect()}
    lines = pd.read_parquet(f"{odd}/people_json.parquet")
    keys = {d["id"] for d in (_valid_line(b) for b in lines["body"]) if d is not None}
    after = {r["id"]: r["name"] for r in people.suffix_imported_names(spark, odd).collect()}
    for k, n in before.items():
        want = n + " updated" if (k in keys and n is not None) else n
        assert after[k] == want


@pytest.mark.parametrize("op", ["index", "update"])
def test_single_op_changes(spark, odd, op):
    table = _people_dict(odd)
    log = pd.read_parquet(f"{odd}/people_changes.parquet").sort_values(["batch_id", "seq"])
    for r in log[log["op"] == op].to_dict("records"):
        d = _parse(r["patch"])
        if d is None or not all(_compatible(f, d[f]) for f in TYPES if f in d):
            continue
        if op == "index":
            table[r["id"]] = {"id": r["id"], **{f: d.get(f) for f in TYPES}}
        elif r["id"] in table:
            for f, v in d.items():
                if f in TYPES:
                    table[r["id"]][f] = v
    job = people.upsert_indexed if op == "index" else people.patch_people
    got = {r["id"]: _norm_row(r.asDict()) for r in job(spark, odd).collect()}
    assert got == {k: _norm_row(v) for k, v in table.items()}


def test_widening_import_adds_columns(spark, odd):
    out = people.widen_schema_import(spark, odd)
    assert set(PEOPLE_COLUMNS) <= set(out.columns)
    assert out.count() == out.select("id").distinct().count()


def test_widening_import_keeps_awkward_keys(spark):
    # JSON lines made up for this test: keys with dots, quotes and other case.
    current = spark.createDataFrame([("a", "old", 1), ("z", "kept", 2)], "id string, name string, age int")
    rows = [(1, '{"id": "a", "name": "first"}'), (3, '{"id": "a", "Name": "N", "x.y": 2, "it\'s": true, "o": {"p": [1]}}'),
            (2, '{"id": "b", "age": "text", "name": null}'), (4, '[1]'), (5, "{"), (6, '{"id": 7}'), (7, None)]
    out = documents.widen_import(current, spark.createDataFrame(rows, "line_no long, body string"))
    got = {r["id"]: r.asDict() for r in out.collect()}
    assert got["a"] == {"id": "a", "name": None, "age": None, "Name_": "N", "x.y": 2, "it's": True, "o": '{"p":[1]}'}
    assert got["z"]["name"] == "kept" and got["b"]["age"] is None and set(got) == {"a", "b", "z"}
    with pytest.raises(ValueError):
        documents.widen_import(current, spark.createDataFrame(rows, "line_no long, body string"), max_keys=3)
    assert documents.widen_import(current, spark.createDataFrame([], "line_no long, body string")).count() == 2


def test_append_writes_only_new_rows(spark, odd, tmp_path):
    table = str(tmp_path / "people")
    people.match_all(spark, odd).write.parquet(table)
    files = {f.name for f in (tmp_path / "people").glob("*.parquet")}
    n = people.append_imported(spark, odd, table).count()
    assert files < {f.name for f in (tmp_path / "people").glob("*.parquet")}
    assert n == people.append_imported(spark, odd).count()


def test_change_log_resumes_from_its_folder(spark, odd, tmp_path):
    state = str(tmp_path / "state")
    first = sorted(map(str, people.apply_changes(spark, odd, state).collect()))
    assert sorted(map(str, people.apply_changes(spark, odd, state).collect())) == first
    assert [p.name for p in (tmp_path / "state").glob("v=*")] == ["v=1"]
