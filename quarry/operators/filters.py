"""Structured predicates and projections.

Predicates are plain Columns on raw fields, so comparisons, IN lists and
prefixes reach the Parquet reader as pushed filters.  Boolean combinators
follow search semantics: a null field makes its clause false, and a negated
clause keeps rows that lack the field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import day_range
from quarry.functions.text import whitespace_tokens, wildcard_to_like


def term(field: str, value) -> Column:
    """Exact, unanalysed equality."""
    return F.col(field) == F.lit(value)


def terms(field: str, values: list) -> Column:
    """Membership in a literal list."""
    return F.col(field).isin(list(values))


def in_range(field: str, gte=None, lte=None, gt=None, lt=None) -> Column:
    """Bounds; any subset of gte/lte/gt/lt.  Null never matches."""
    c = F.col(field).isNotNull()
    if gte is not None:
        c = c & (F.col(field) >= F.lit(gte))
    if lte is not None:
        c = c & (F.col(field) <= F.lit(lte))
    if gt is not None:
        c = c & (F.col(field) > F.lit(gt))
    if lt is not None:
        c = c & (F.col(field) < F.lit(lt))
    return c


def date_range(ts: Column | str, lo_day: str, hi_day: str) -> Column:
    """Inclusive date-only bounds on a timestamp: hi covers its whole day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = day_range(lo_day, hi_day)
    return (c >= lo) & (c < hi)


def prefix(field: str, value: str) -> Column:
    """The raw value starts with `value`."""
    return F.col(field).startswith(F.lit(value))


def wildcard(field: str, pattern: str) -> Column:
    """Whole-value wildcard: * any run, ? one character, all else literal."""
    return F.col(field).like(wildcard_to_like(pattern))


def word_wildcard(field: str, pattern: str) -> Column:
    """Some word of the field fits the wildcard as a whole, case ignored.  Words
    are runs of characters other than white space; null has none."""
    like = wildcard_to_like(pattern.lower())
    return F.coalesce(F.exists(whitespace_tokens(field), lambda w: w.like(like)), F.lit(False))


def must_not(pred: Column) -> Column:
    """Negation that keeps rows where the clause is unknown (null field)."""
    return ~F.coalesce(pred, F.lit(False))


def clause(pred: Column) -> Column:
    """A clause as a definite boolean: null counts as false."""
    return F.coalesce(pred, F.lit(False))


def should_count(*preds: Column) -> Column:
    """How many of the optional clauses hold."""
    total = F.lit(0)
    for p in preds:
        total = total + clause(p).cast("int")
    return total


def select_fields(df: DataFrame, includes: list[str], excludes: list[str] = ()) -> DataFrame:
    """Keep included fields (dotted paths reach into structs); excludes win.
    Sub-fields keep the order given; a null struct stays null."""
    excl = set(excludes)
    order: list[str] = []
    nested: dict[str, list[str]] = {}
    for path in includes:
        if path in excl:
            continue
        top, _, rest = path.partition(".")
        if top not in order:
            order.append(top)
        if rest:
            nested.setdefault(top, [])
            if rest not in nested[top]:
                nested[top].append(rest)
    cols = []
    for top in order:
        if top in excl:
            continue
        if top in nested:
            sub = [F.col(f"{top}.{r}").alias(r) for r in nested[top] if f"{top}.{r}" not in excl]
            cols.append(F.when(F.col(top).isNotNull(), F.struct(*sub)).alias(top))
        else:
            cols.append(F.col(top))
    return df.select(*cols)


def post_filter(base: DataFrame, bucket_key: str, hit_filter: Column, hit_cols: list[str]) -> DataFrame:
    """Buckets over the whole base beside hits narrowed by `hit_filter`:
    kind 'bucket' rows carry doc_count, kind 'hit' rows carry the hit fields."""
    buckets = (base.where(F.col(bucket_key).isNotNull()).groupBy(bucket_key)
               .agg(F.count(F.lit(1)).alias("doc_count")).withColumn("kind", F.lit("bucket")))
    hits = base.where(hit_filter).select(*hit_cols).withColumn("kind", F.lit("hit"))
    return buckets.unionByName(hits, allowMissingColumns=True)
