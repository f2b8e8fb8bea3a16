"""Boolean searches composed of scored and unscored clauses.

A search is a tree: :class:`Text` clauses score a field by BM25, :class:`Holds`
clauses test a condition on the row, and :class:`Bool` combines clauses, also
other trees.  The whole tree runs as one scan, which keeps only the places of
the query terms, one aggregate for the corpus statistics of all text clauses,
and one expression per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators.filters import clause as definite
from quarry.operators.ranking import LiteralQuery
from quarry.session import materialize


@dataclass(frozen=True, eq=False)
class Text:
    """The field holds a token of `query`, or each of them with `every`; adds
    `boost` times its score.  With `slop` near tokens score more."""

    field: str
    query: str
    boost: float = 1.0
    every: bool = False
    slop: int | None = None


@dataclass(frozen=True, eq=False)
class Holds:
    """The condition is true (null counts as false); adds `boost`, whatever the
    number of values that meet it."""

    condition: Column
    boost: float = 0.0


@dataclass(frozen=True, eq=False)
class Bool:
    """All of `must` and `filters`, none of `must_not`, and at least `at_least`
    of `should` hold.

    Scores of `must` and of the `should` clauses that hold are added; `filters`
    and `must_not` add nothing.  Unless given, `at_least` is 1 for a search of
    only optional clauses, else 0.
    """

    must: Sequence[Clause] = ()
    should: Sequence[Clause] = ()
    filters: Sequence[Clause] = ()
    must_not: Sequence[Clause] = ()
    at_least: int | None = None
    boost: float = 1.0


Clause = Text | Holds | Bool


def _leaves(clause: Clause) -> Iterator[Text | Holds]:
    if isinstance(clause, Bool):
        for part in (*clause.must, *clause.should, *clause.filters, *clause.must_not):
            yield from _leaves(part)
    else:
        yield clause


def _combined(tree: Bool, results: dict[int, tuple[Column, Column]]) -> tuple[Column, Column]:
    """Whether the tree holds, and its score; `results` has those of its leaves."""

    def of(clause: Clause) -> tuple[Column, Column]:
        return _combined(clause, results) if isinstance(clause, Bool) else results[id(clause)]

    holds, score, optional = F.lit(True), F.lit(0.0), F.lit(0)
    for part in tree.must:
        held, points = of(part)
        holds, score = holds & held, score + points
    for part in tree.filters:
        holds = holds & of(part)[0]
    for part in tree.must_not:
        holds = holds & ~of(part)[0]
    for part in tree.should:
        held, points = of(part)
        optional, score = optional + held.cast("int"), score + F.when(held, points).otherwise(0.0)
    least = tree.at_least
    if least is None:
        least = int(bool(tree.should) and not tree.must and not tree.filters)
    return (holds & (optional >= least) if least else holds), score * tree.boost


def bool_search(docs: DataFrame, id_col: str, search: Clause) -> DataFrame:
    """(id, score) of every row that meets `search`.

    Corpus statistics cover all rows of `docs`, before any clause.  A text
    clause without tokens, and any clause on a null field, does not hold.
    """
    spark, tree = docs.sparkSession, search if isinstance(search, Bool) else Bool(must=[search])
    leaves = list({id(c): c for c in _leaves(tree)}.values())
    texts = [c for c in leaves if isinstance(c, Text)]
    queries = {id(c): LiteralQuery(spark, c.query) for c in texts}
    fields = list(dict.fromkeys(c.field for c in texts))
    names = {id(c): f"clause_{n}" for n, c in enumerate(leaves)}

    none = F.array().cast("array<string>")
    analysed = docs.select(
        F.col(id_col).alias("id"), *[F.coalesce(tokens(f), none).alias(f"tokens_{n}") for n, f in enumerate(fields)],
        *[definite(c.condition).alias(names[id(c)]) for c in leaves if isinstance(c, Holds)])
    rows = materialize(analysed.select("id", *[
        queries[id(c)].row(F.col(f"tokens_{fields.index(c.field)}")).alias(names[id(c)]) if isinstance(c, Text)
        else names[id(c)] for c in leaves]), "clauses")
    if texts:
        stats = rows.agg(*[queries[id(c)].statistics(F.col(names[id(c)])).alias(f"{names[id(c)]}_stats") for c in texts])
        # The statistics side is a global aggregate: exactly one row.
        rows = rows.join(F.broadcast(stats), how="inner", on=F.lit(True))

    results = {}
    for c in leaves:
        value = F.col(names[id(c)])
        if isinstance(c, Holds):
            results[id(c)] = value, F.lit(float(c.boost))
            continue
        query = queries[id(c)]
        held = query.held(value) >= max(1, len(query.terms) if c.every else 1)
        points = query.scores(value, F.col(f"{names[id(c)]}_stats"), c.slop)["score"]
        results[id(c)] = held, F.when(held, points * c.boost).otherwise(0.0)
    holds, score = _combined(tree, results)
    return rows.where(holds).select("id", score.alias("score"))
