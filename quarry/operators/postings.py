"""A saved term index: searches read postings instead of analysing text again.

An index is a folder with three tables:

* ``postings`` (bucket, field, term, id, positions, doc_len): one row for each
  field, term and document.  Rows lie in folders by a hash of the term and are
  sorted by field and term, so a query opens only the folders of its terms and
  skips the row groups of others.  A frequent term is spread over several files
  by document.
* ``lengths`` (field, id, doc_len): the number of tokens of each text.
* ``fields`` (field, n_docs, avg_len): what ranking needs to know of a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import literal_tokens, tokens
from quarry.operators import ranking


def _bucket(term: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


class TermIndex:
    """The index in the folder `location`, written by :meth:`build`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    @classmethod
    def build(cls, docs: DataFrame, id_col: str, fields: list[str], location: str, buckets: int = 32,
              slices: int = 8) -> TermIndex:
        """Index the text `fields` of `docs` in a new folder.

        `buckets` is the number of term folders, `slices` the number of parts
        that a single term is spread over.  Null or empty texts have no rows.
        """
        index = cls(docs.sparkSession, location)
        texts = F.array(*[F.struct(F.lit(f).alias("field"), tokens(f).alias("toks")) for f in fields])
        rows = docs.select(F.col(id_col).alias("id"), F.inline(texts)).where(F.size("toks") > 0)
        lengths = rows.select("field", "id", F.size("toks").alias("doc_len"))
        lengths.write.parquet(f"{index.location}/lengths")
        (index.lengths().groupBy("field").agg(F.count("*").alias("n_docs"), F.avg("doc_len").alias("avg_len"))
         .coalesce(1).write.parquet(f"{index.location}/fields"))
        occurrences = (rows.select("field", "id", F.size("toks").alias("doc_len"), F.posexplode("toks").alias("pos", "term"))
                       .withColumns({"bucket": _bucket("term", buckets), "slice": F.pmod(F.xxhash64("id"), F.lit(slices))}))
        # One exchange serves the grouping, the order and the folders.
        (occurrences.repartition("bucket", "slice").groupBy("bucket", "slice", "field", "term", "id", "doc_len")
         .agg(F.sort_array(F.collect_list("pos")).alias("positions")).sortWithinPartitions("bucket", "field", "term", "id")
         .select("bucket", "field", "term", "id", "positions", "doc_len")
         .write.option("parquet.block.size", 16 << 20).partitionBy("bucket").parquet(f"{index.location}/postings"))
        index.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{index.location}/layout")
        return index

    def postings(self) -> DataFrame:
        return (self.spark.read.parquet(f"{self.location}/postings")
                .select("field", "term", "id", "positions", "doc_len", "bucket"))

    def lengths(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/lengths")

    def statistics(self, field: str) -> DataFrame:
        """One row (n_docs, avg_len) for a field, also for one without any token."""
        return (self.spark.read.parquet(f"{self.location}/fields").where(F.col("field") == field)
                .agg(F.coalesce(F.max("n_docs"), F.lit(0)).alias("n_docs"), F.max("avg_len").alias("avg_len")))

    def _places(self, field: str, terms: list[str]) -> DataFrame:
        """(term, id, positions, dl) of the given terms; reads only their folders."""
        buckets = self.spark.read.parquet(f"{self.location}/layout").first()["buckets"]
        wanted = self.spark.range(1).select(F.array(*[_bucket(F.lit(t), buckets) for t in terms]).alias("b")).first()["b"]
        return (self.postings().where(F.col("bucket").isin(wanted) & (F.col("field") == field) & F.col("term").isin(terms))
                .select("term", "id", "positions", F.col("doc_len").alias("dl")))

    def search(self, field: str, query: str, slop: int | None = None) -> DataFrame:
        """(id, match, phrase_freq, least_slop, score): the ranking that
        :func:`ranking.search` gives over the indexed text."""
        terms = literal_tokens(self.spark, query)
        queries = self.spark.createDataFrame([(0, n, t, len(terms)) for n, t in enumerate(terms)],
                                             "qid long, slot int, term string, n_slots int")
        places = self._places(field, sorted(set(terms)) or [""])
        return ranking.rank_places(places, self.statistics(field), queries, slop=slop).drop("qid")

    def search_all(self, field: str, queries: DataFrame, slop: int | None = None) -> DataFrame:
        """The ranking of :func:`ranking.rank` for a table of query tokens."""
        terms = queries.select("term").distinct()
        places = (self.postings().where(F.col("field") == field).join(terms, "term", "left_semi")
                  .select("term", "id", "positions", F.col("doc_len").alias("dl")))
        return ranking.rank_places(places, self.statistics(field), queries, slop=slop)
