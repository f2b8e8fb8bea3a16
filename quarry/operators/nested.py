"""Merging JSON patches into nested documents.

Objects merge field by field, lists and single values are replaced, and an
explicit null clears a field or a whole object together with all that earlier
patches put into it.  The last write of each field and the last clearing of each
object decide, so any number of patches is one aggregate per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.documents import field_checks


def _paths(schema: StructType, above: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], str | None]]:
    """All (path, type) of a schema; objects have no type and come before their fields."""
    out = []
    for field in schema:
        path = (*above, field.name)
        if isinstance(field.dataType, StructType):
            out += [(path, None), *_paths(field.dataType, path)]
        else:
            out.append((path, field.dataType.simpleString()))
    return out


def merge_patches(docs: DataFrame, patches: DataFrame, key: str, order: list[str], patch: str = "patch") -> DataFrame:
    """`docs` after all `patches` (key, order columns, JSON text), in their order.

    Fields are those of the schema of `docs`; others in a patch are ignored.  A
    patch that is null, no JSON object or has a field of another type changes
    nothing, and unknown keys insert nothing.  A null object that is patched
    becomes one whose other fields are null.  `order` must tell patches of a key
    apart.
    """
    paths = _paths(StructType([f for f in docs.schema if f.name != key]))
    names = {path: f"f{n}" for n, (path, _) in enumerate(paths)}
    parsed = patches.select(F.col(key).alias("key"), F.struct(*order).alias("o"), F.expr(f"try_parse_json(`{patch}`)").alias("v"))
    parsed = parsed.withColumns({names[p]: F.expr(f"variant_get(v, '$.{'.'.join(p)}')") for p, _ in paths})
    valid = F.coalesce(F.expr("schema_of_variant(v)").startswith("OBJECT"), F.lit(False))
    values, aggregates = {}, []
    for path, kind in paths:
        name = names[path]
        if kind:
            present, fits, value = field_checks(name, kind)
            values[f"{name}_value"] = F.when(present, F.struct("o", value.alias("value")))
            aggregates.append(F.max_by(f"{name}_value", F.when(F.col(f"{name}_value").isNotNull(), F.col("o"))).alias(name))
        else:
            null = F.expr(f"is_variant_null({name})")
            is_object = F.expr(f"schema_of_variant({name})").startswith("OBJECT")
            fits = F.coalesce(null | is_object, F.lit(True))
            values[f"{name}_cleared"], values[f"{name}_filled"] = F.when(null, F.col("o")), F.when(is_object, F.col("o"))
            aggregates += [F.max(f"{name}_{what}").alias(f"{name}_{what}") for what in ("cleared", "filled")]
        valid = valid & fits
    last = parsed.withColumns(values).where(valid).groupBy("key").agg(*aggregates)

    def later(event: Column, cleared: Column | None) -> Column:
        return event.isNotNull() if cleared is None else event.isNotNull() & (cleared.isNull() | (event > cleared))

    def merged(schema: StructType, above: tuple[str, ...], stored: Column | None, cleared: Column | None) -> list[Column]:
        out = []
        for field in schema:
            path = (*above, field.name)
            name, old = names[path], F.col(f"d.{field.name}") if stored is None else stored[field.name]
            kept = old if cleared is None else F.when(cleared.isNull(), old)
            if not isinstance(field.dataType, StructType):
                out.append(F.when(later(F.col(name)["o"], cleared), F.col(name)["value"]).otherwise(kept).alias(field.name))
                continue
            own, filled = F.col(f"{name}_cleared"), F.col(f"{name}_filled")
            gone = own if cleared is None else F.greatest(own, cleared)
            there = later(filled, gone) | (gone.isNull() & old.isNotNull())
            out.append(F.when(there, F.struct(*merged(field.dataType, path, old, gone))).alias(field.name))
        return out

    joined = docs.alias("d").join(last, F.col(f"d.{key}") == F.col("key"), "left")
    fields = StructType([f for f in docs.schema if f.name != key])
    return joined.select(F.col(f"d.{key}"), *merged(fields, (), None, None)).select(*docs.columns)
