"""Suggestions for misspelt words: a fuzzy join of two vocabularies.

Two words within k edits share a string that both reach by deleting at most k
characters.  Each word therefore gives the strings that its first characters
leave after deletions, words meet in an equi-join on these strings, and only
words that met are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Deletions are made in so many first characters, so that long words have few keys.
PREFIX = 10


def edit_distance(a: Column, b: Column) -> Column:
    """Edits from `a` to `b`: insert, delete or replace a character, or swap two
    neighbours.  A swapped pair is not edited again."""

    def letters(word: Column) -> Column:
        return F.when(F.length(word) > 0, F.transform(
            F.sequence(F.lit(1), F.length(word)), lambda i: F.substr(word, i, F.lit(1)))).otherwise(F.array().cast("array<string>"))

    target = letters(b)

    def next_row(state: Column, letter: Column) -> Column:
        def cell(row: Column, at: Column) -> Column:
            here, above = F.get(target, at), state["row"]
            costs = [F.get(row, at) + 1, F.get(above, at + 1) + 1, F.get(above, at) + (here != letter).cast("int")]
            swapped = (at > 0) & (here == state["letter"]) & (F.get(target, at - 1) == letter)
            return F.array_append(row, F.least(*costs, F.when(swapped, F.get(state["before"], at - 1) + 1)))

        places = F.when(F.size(target) > 0, F.sequence(F.lit(0), F.size(target) - 1)).otherwise(F.array().cast("array<int>"))
        row = F.aggregate(places, F.array(F.get(state["row"], F.lit(0)) + 1), cell)
        return F.struct(state["row"].alias("before"), row.alias("row"), letter.alias("letter"))

    start = F.struct(F.lit(None).cast("array<int>").alias("before"), F.sequence(F.lit(0), F.size(target)).alias("row"),
                     F.lit(None).cast("string").alias("letter"))
    return F.aggregate(letters(a), start, next_row, lambda s: F.element_at(s["row"], -1))


def deletion_keys(word: Column, edits: int) -> Column:
    """The strings that words within `edits` edits of `word` have at least one of."""

    def shorter(words: Column) -> Column:
        return F.flatten(F.transform(words, lambda w: F.when(F.length(w) > 0, F.transform(
            F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1))))
            .otherwise(F.array().cast("array<string>"))))

    found = [F.array(F.substr(word, F.lit(1), F.lit(PREFIX)))]
    for _ in range(edits):
        found.append(F.array_distinct(shorter(found[-1])))
    return F.array_distinct(F.transform(F.concat(*found), lambda w: F.substr(w, F.lit(1), F.lit(PREFIX - edits))))


def allowed_edits(word: Column) -> Column:
    """Edits that a searched word may have: none up to two characters, one up to
    five, else two."""
    return F.when(F.length(word) <= 2, 0).when(F.length(word) <= 5, 1).otherwise(2)


def closest_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(token, suggestion, edits) for each of `words` (token) that has a near one
    in `vocabulary` (term, articles): the one with fewest edits, ties by more
    articles, then by term."""
    keyed = [words.select("token", allowed_edits(F.col("token")).alias("allowed")).where(F.col("allowed") == k)
             .select("token", "allowed", F.explode(deletion_keys(F.col("token"), k)).alias("key")) for k in (1, 2)]
    known = [vocabulary.select("term", "articles", F.lit(k).alias("allowed"), F.explode(deletion_keys(F.col("term"), k)).alias("key"))
             for k in (1, 2)]
    met = (keyed[0].unionByName(keyed[1]).join(known[0].unionByName(known[1]), ["allowed", "key"])
           .where(F.abs(F.length("token") - F.length("term")) <= F.col("allowed"))
           .select("token", "term", "articles", "allowed").distinct()
           # A swap is two plain edits, so this cheaper distance rules most pairs out.
           .where(F.levenshtein("token", "term") <= 2 * F.col("allowed")))
    near = met.withColumn("edits", edit_distance(F.col("token"), F.col("term"))).where("edits <= allowed")
    best = near.groupBy("token").agg(F.min(F.struct("edits", -F.col("articles"), "term")).alias("best"))
    return best.select("token", F.col("best.term").alias("suggestion"), F.col("best.edits").alias("edits"))
