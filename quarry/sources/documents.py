"""Bulk JSON loads with a rejects table, JSON and CSV exports, time scans and
the typed log load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_mixed_timestamp
from quarry.functions.documents import PEOPLE_COLUMNS, PEOPLE_FIELDS, parse_documents
from quarry.operators.changes import latest_per_key, upsert


def split_json_lines(lines: DataFrame, body: str = "body",
                     fields: list[tuple[str, str]] = PEOPLE_FIELDS, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) JSON lines.  Valid rows keep the line's other columns
    and gain typed fields; rejected rows keep the line's columns and gain
    ``reason``, the first problem found."""
    p = parse_documents(lines, body, fields, key=key, prefix="d_")
    base_cols = lines.columns
    valid = p.where(F.col("d__valid"))
    rejected = p.where(~F.col("d__valid")).select(*base_cols, F.col("d__reason").alias("reason"))
    return valid, rejected


def documents_from_lines(valid: DataFrame, order_col: str, fields: list[tuple[str, str]] = PEOPLE_FIELDS,
                         key: str = "id") -> DataFrame:
    """One document per key from valid parsed lines: the line with the
    greatest `order_col` wins; fields it lacks are null."""
    docs = valid.select(F.col(f"d_{key}").alias(key), F.col(order_col).alias("_ord"),
                        *[F.col(f"d_{f}").alias(f) for f, _ in fields])
    return latest_per_key(docs, key, ["_ord"]).drop("_ord")


def bulk_import(current: DataFrame, lines: DataFrame, order_col: str = "line_no",
                body: str = "body") -> tuple[DataFrame, DataFrame]:
    """(new table, rejected lines): last valid line per key wholly replaces
    or inserts; invalid lines go to the rejects table."""
    valid, rejected = split_json_lines(lines, body)
    docs = documents_from_lines(valid, order_col)
    return upsert(current.select(*PEOPLE_COLUMNS), docs.select(*PEOPLE_COLUMNS)), rejected


def write_table(df: DataFrame, location: str, mode: str = "errorifexists") -> DataFrame:
    """Write `df` as Parquet at `location` and return the table read back."""
    df.write.mode(mode).parquet(location)
    return df.sparkSession.read.parquet(location)


def export_json_lines(df: DataFrame, location: str) -> None:
    """Write JSON lines (null fields omitted), one file per partition."""
    df.write.mode("errorifexists").json(location)


def csv_field(c: Column) -> Column:
    """One CSV field (RFC 4180): quoted, with quotes doubled, only when the
    value holds a comma, quote or line break; null becomes empty."""
    needs = c.rlike('[",\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def export_csv_column(df: DataFrame, column: str, location: str) -> None:
    """Write one column as a headerless CSV: one line per row, values as
    stored (spaces kept), a null as an empty line.  Spark's CSV writer skips
    rows whose only field is empty, so the field is formatted here and the
    lines are written as text."""
    df.select(csv_field(F.col(column)).alias("value")).write.mode("errorifexists").text(location)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Text lines of a written folder, exactly as stored."""
    return spark.read.text(location).withColumnRenamed("value", "line")


def time_range(ts: str, lo: Column, hi: Column) -> Column:
    """lo <= ts <= hi, both inclusive; null times never match."""
    return (F.col(ts) >= lo) & (F.col(ts) <= hi)


LOG_COLUMNS = ["id", "status", "appli_name", "content", "message", "event_time", "log_time", "fields"]


def typed_logs(raw: DataFrame) -> DataFrame:
    """Typed log rows: event_time parsed from fields_timestamp as UTC.
    Redelivered copies are still present (see `ingest_logs`)."""
    return raw.withColumn("event_time", parse_mixed_timestamp("fields_timestamp")).select(*LOG_COLUMNS)


def ingest_logs(raw: DataFrame) -> DataFrame:
    """One row per log id (redelivered copies are identical and collapse),
    with event_time normalised to UTC.  The dedup is a keyed aggregate, so
    it is combined map-side before the shuffle."""
    t = typed_logs(raw)
    rest = [c for c in LOG_COLUMNS if c != "id"]
    return t.groupBy("id").agg(F.first(F.struct(*rest)).alias("_r")).select("id", "_r.*")


_SCALAR_TYPES = {"BIGINT": "bigint", "INT": "bigint", "SMALLINT": "bigint", "TINYINT": "bigint",
                 "DOUBLE": "double", "FLOAT": "double", "STRING": "string", "BOOLEAN": "boolean",
                 "DATE": "date", "TIMESTAMP": "timestamp"}


def _spark_type(variant_type: str | None) -> str:
    if variant_type is None:
        return "string"
    if variant_type.startswith("DECIMAL"):
        return "double"
    return _SCALAR_TYPES.get(variant_type, "json")


def widen_import(current: DataFrame, lines: DataFrame, body: str = "body", key: str = "id",
                 order_col: str = "line_no", max_keys: int = 2000) -> DataFrame:
    """Import arbitrary JSON objects, widening the schema with fields first
    seen in the input.

    Top-level keys and their merged types come from a distributed aggregate;
    only this key list reaches the driver.  Input with more than `max_keys`
    different keys has data for keys, which no table can hold as columns, and
    is refused with an error.  Known columns keep their type (a value that
    does not fit becomes null); new scalar fields get the inferred type and
    nested ones are kept as JSON text.  A new key that differs from a column
    only in case gets underscores at its end.  Lines that are not objects or
    lack a string key are left out; the last line per key wins and wholly
    replaces the row.
    """
    objects = (lines.select(F.expr(f"try_cast(try_parse_json(trim(`{body}`)) AS map<string, variant>)").alias("fields"),
                            F.col(order_col).alias("line"))
               .where(F.schema_of_variant(F.try_element_at("fields", F.lit(key))) == "STRING"))
    found = (objects.select(F.explode("fields")).groupBy("key")
             .agg(F.schema_of_variant_agg("value").alias("type")).limit(max_keys + 1).collect())
    if len(found) > max_keys:
        raise ValueError(f"more than {max_keys} different keys")
    known = {f.name: f.dataType.simpleString() for f in current.schema.fields}
    taken, columns = {name.lower() for name in known}, []
    for row in sorted(found, key=lambda r: r["key"]):
        name, value = row["key"], F.try_element_at("fields", F.lit(row["key"]))
        if name not in known:
            while not name or name.lower() in taken:
                name += "_"
            taken.add(name.lower())
        target = known.get(name) or _spark_type(row["type"])
        columns.append((F.to_json(value) if target == "json" else F.try_variant_get(value, "$", target)).alias(name))
    if not columns:
        return current
    last = (objects.groupBy(F.try_variant_get(F.try_element_at("fields", F.lit(key)), "$", "string").alias("owner"))
            .agg(F.max_by("fields", "line").alias("fields")))
    docs = last.select(*columns)
    return current.join(docs.select(key), key, "left_anti").unionByName(docs, allowMissingColumns=True)
