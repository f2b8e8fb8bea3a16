"""Checking and typing raw JSON documents with Spark's VARIANT functions.

A raw line is parsed once into a VARIANT; each expected field is then checked
for presence, JSON null and type.  This tells an absent key from an explicit
null, and a number from a numeric-looking string, which ``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a person document with their Spark types.
PEOPLE_FIELDS: list[tuple[str, str]] = [
    ("name", "string"),
    ("age", "int"),
    ("money", "double"),
    ("address", "string"),
    ("birthday", "string"),
    ("account", "string"),
]
PEOPLE_COLUMNS = ["id"] + [f for f, _ in PEOPLE_FIELDS]
PEOPLE_DDL = "id string, " + ", ".join(f"{f} {t}" for f, t in PEOPLE_FIELDS)

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def field_checks(fcol: str, typ: str) -> tuple[Column, Column, Column]:
    """(present, compatible, typed value) of one field, given the column
    `fcol` holding that field's VARIANT (SQL null when the key is absent)."""
    fv = F.col(fcol)
    present = fv.isNotNull()
    is_null = F.coalesce(F.expr(f"is_variant_null(`{fcol}`)"), F.lit(False))
    t = F.expr(f"schema_of_variant(`{fcol}`)")
    if typ == "string":
        ok = is_null | (t == "STRING")
        val = F.expr(f"try_variant_get(`{fcol}`, '$', 'string')")
    elif typ in ("int", "bigint"):
        as_int = F.expr(f"try_variant_get(`{fcol}`, '$', '{typ}')")
        as_dbl = F.expr(f"try_variant_get(`{fcol}`, '$', 'double')")
        ok = is_null | (t.rlike(_NUMERIC) & as_int.isNotNull() & (as_int.cast("double") == as_dbl))
        val = as_int
    elif typ == "double":
        ok = is_null | t.rlike(_NUMERIC)
        val = F.expr(f"try_variant_get(`{fcol}`, '$', 'double')")
    elif typ == "array<string>":
        ok = is_null | t.isin("ARRAY<STRING>", "ARRAY<VOID>")
        val = F.expr(f"try_variant_get(`{fcol}`, '$', 'array<string>')")
    else:
        raise ValueError(f"unsupported field type {typ}")
    ok = F.coalesce(~present | ok, F.lit(False))
    return present, ok, F.when(ok & present & ~is_null, val)


def parse_documents(df: DataFrame, body: str, fields: list[tuple[str, str]] = PEOPLE_FIELDS,
                    key: str | None = "id", prefix: str = "") -> DataFrame:
    """Add typed fields, presence flags and a validity verdict for JSON text.

    Adds, for every field ``f``: ``{prefix}f`` (typed value, null when absent,
    JSON null or invalid) and ``{prefix}f__present``; and ``{prefix}_valid``
    with ``{prefix}_reason`` naming the first problem.  With `key`, the object
    must hold that field as a non-empty string, returned as ``{prefix}{key}``.
    Unknown extra keys are ignored.
    """
    vname = f"{prefix}_variant"
    out = df.withColumn(vname, F.expr(f"try_parse_json(trim(`{body}`))"))
    # Each field's VARIANT is extracted once; the checks below read it.
    fcols = {name: f"{prefix}_v_{name}" for name, _ in fields}
    out = out.withColumns({c: F.expr(f"variant_get(`{vname}`, '$.{name}')") for name, c in fcols.items()})
    raw = F.col(body)
    is_obj = F.coalesce(F.expr(f"schema_of_variant(`{vname}`)").startswith("OBJECT"), F.lit(False))
    cols = {}
    reasons = [
        (raw.isNull() | (F.trim(raw) == ""), "empty body"),
        (~is_obj, "not a JSON object"),
    ]
    if key is not None:
        kv = F.expr(f"variant_get(`{vname}`, '$.{key}')")
        kt = F.expr(f"schema_of_variant(variant_get(`{vname}`, '$.{key}'))")
        kval = F.expr(f"try_variant_get(`{vname}`, '$.{key}', 'string')")
        reasons.append((kv.isNull(), f"missing {key}"))
        reasons.append((~F.coalesce((kt == "STRING") & (F.length(kval) > 0), F.lit(False)),
                        f"{key} not a non-empty string"))
        cols[f"{prefix}{key}"] = F.when(kt == "STRING", kval)
    for name, typ in fields:
        present, ok, val = field_checks(fcols[name], typ)
        cols[f"{prefix}{name}"] = val
        cols[f"{prefix}{name}__present"] = F.coalesce(present & is_obj, F.lit(False))
        reasons.append((~ok, f"{name} has incompatible type"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(reasons):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    cols[f"{prefix}_reason"] = reason
    cols[f"{prefix}_valid"] = reason.isNull()
    return out.withColumns(cols).drop(vname, *fcols.values())


