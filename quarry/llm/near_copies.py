"""Near copies of documents by an exact Jaccard join of their word n-grams.

The Jaccard distance of two shingle sets is a metric.  The join uses it so:

* *Boundary of the corpus.*  A document within distance 1 - s of another shares
  at least the part s of its shingles with it.  One that has too many shingles
  found nowhere else is farther than that from everything; a third of all
  shingles, chosen by hash, is enough to show this for nearly every original
  text, which then takes no further part.
* *Voronoi regions.*  Pivots are one-shingle sets.  A document of n shingles is
  at distance 1 - 1/n from each pivot that it contains and at 1 from all others,
  so it belongs to the first of its own shingles, the rarest first.
* *Windows.*  Dropping the first k of n shingles moves a document by k/n.  By the
  triangle inequality a partner that has none of them is at least k/n away, so
  only the first (1 - s) n + 1 regions can hold partners, and the document is
  copied to those.
* *Recursion.*  Regions that share documents are joined as one.  Inside, whole
  documents serve as pivots: their distances to all others give the links, and
  the triangle inequality shows which documents need not become pivots
  themselves.  A region too large for one task is split into blocks that are
  joined pair by pair.

Document pivots alone would not do at the top: unrelated texts are all at
distance 1 from each other, so no region would exclude any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import unused, whole_groups
from quarry.session import materialize, read_table

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LINKS_OF_PIVOTS = 8


def _sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where those of each text start."""
    data = LOWER[data]
    starts, ends, first = bytetext.words(data, bounds)
    words = bytetext.SpanHashes(data).of(starts, ends)
    hashes, at = bytetext.word_windows(words, first, size)
    text = np.searchsorted(first, at, "right") - 1
    for few in range(1, size):
        short = np.flatnonzero(np.diff(first) == few)
        if len(short):
            places = (first[short][:, None] + np.arange(few)).ravel()
            whole, _ = bytetext.word_windows(words[places], np.arange(0, len(places) + 1, few), few)
            hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    hashes, text = hashes[order], text[order]
    cuts = np.searchsorted(text, np.arange(len(bounds)))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def shingle_set(text: str | Column, size: int = 5, part: float = 1.0) -> Column:
    """Struct (n, low, high, shingles) of the set of `size`-word shingles of a
    whole text, A-Z taken as a-z: their number, a 128-bit hash of the set, and
    the hashes of the shingles, or of the given part of all possible ones.

    A text with fewer words is one shingle; without words, or null, it has none.
    """
    limit = np.uint64(min(2**64 - 1, int(part * 2**64)))

    def summarize(texts: pa.Array) -> pa.Array:
        n, low, high, sizes, kept = [], [], [], [], []
        for _, data, bounds in bytetext.blocks(texts):
            hashes, cuts = _sets(data, bounds, size)
            n.append(np.diff(cuts))
            for out, values in ((low, hashes), (high, bytetext.mixed(hashes ^ bytetext.ODD))):
                out.append(np.diff(np.concatenate([[np.uint64(0)], np.cumsum(values)])[cuts]))
            chosen = hashes <= limit
            sizes.append(np.diff(np.concatenate([[0], np.cumsum(chosen)])[cuts]))
            kept.append(hashes[chosen])
        n, sizes = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (n, sizes))
        low, high, kept = (np.concatenate([*x, np.zeros(0, np.uint64)]).view(np.int64) for x in (low, high, kept))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(kept))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(low), pa.array(high), lists],
                                          ["n", "low", "high", "shingles"])

    udf = F.arrow_udf(summarize, "struct<n: long, low: long, high: long, shingles: array<long>>")
    return udf.asNondeterministic()(text)


def components(members: DataFrame) -> DataFrame:
    """(node, root): for each node of `members` (grp, node) the smallest node
    that it reaches through shared groups.

    Groups become stars around their smallest node.  Then every node takes the
    smallest root among its neighbours, and the root of that root, until none
    changes; the table of roots is written anew in each turn.
    """
    leaders = members.groupBy("grp").agg(F.min("node").alias("leader"))
    star = (members.join(leaders, "grp").where("node != leader").select("node", F.col("leader").alias("other")).distinct())
    star = materialize(star, "star")
    edges = star.union(star.select("other", "node"))
    roots = materialize(edges.groupBy("node").agg(F.min("other").alias("o"))
                        .select("node", F.least("node", "o").alias("root")), "roots")
    while True:
        near = (edges.join(roots.select(F.col("node").alias("other"), F.col("root").alias("r")), "other")
                .groupBy("node").agg(F.min("r").alias("r")))
        ahead = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = materialize(
            roots.join(ahead, "root").join(near, "node")
            .select("node", F.least("root", "next", "r").alias("root"), F.col("root").alias("old")), "roots")
        if new.where("root != old").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")


def linked(sizes: np.ndarray, bounds: np.ndarray, codes: np.ndarray, percent: int) -> np.ndarray:
    """For each set its component number, sets being linked at a Jaccard
    similarity of at least `percent`.

    Set i has `sizes[i]` members, of which ``codes[bounds[i]:bounds[i + 1]]``
    (numbers from 0) occur in other sets.  Sets become pivots until every set
    outside the largest component was one, or cannot have a link left.
    """
    count = len(sizes)
    owner = np.repeat(np.arange(count), np.diff(bounds))
    order = np.argsort(codes, kind="stable")
    holders = owner[order]
    begin = np.searchsorted(codes[order], np.arange(codes.max(initial=-1) + 2))
    group = np.arange(count)
    waiting = np.ones(count, bool)
    seen: list[np.ndarray] = []
    reach = 1 - percent / 100 + 1e-9
    while True:
        open_ = waiting & (group != np.bincount(group).argmax())
        if not open_.any():
            return group
        pivot = int(np.flatnonzero(open_)[np.argmax(np.diff(bounds)[open_])])
        waiting[pivot] = False
        other = group != group[pivot]
        for distance in seen:
            other &= np.abs(distance - distance[pivot]) <= reach
        if not other.any():
            continue
        mine = codes[bounds[pivot]:bounds[pivot + 1]]
        common = np.bincount(np.concatenate([holders[begin[c]:begin[c + 1]] for c in mine]), minlength=count)
        union = sizes + sizes[pivot] - common
        near = np.flatnonzero(100 * common >= percent * union)
        group[np.isin(group, group[near])] = group[pivot]
        if len(seen) < LINKS_OF_PIVOTS:
            seen.append(1 - common / union)


def _join_regions(percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "region", 5_000):
            region, node, n = (table[c].to_numpy() for c in ("region", "node", "n"))
            shared = table["shared"].combine_chunks()
            bounds = np.concatenate([[0], np.cumsum(shared.value_lengths().to_numpy())]).astype(np.int64)
            values = shared.flatten().to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, region[1:] != region[:-1])), len(region))
            leader = np.empty(len(node), np.int64)
            for a, b in zip(cuts[:-1], cuts[1:]):
                codes = np.unique(values[bounds[a]:bounds[b]], return_inverse=True)[1]
                group = linked(n[a:b], bounds[a:b + 1] - bounds[a], codes, percent)
                smallest = np.full(b - a, np.iinfo(np.int64).max)
                np.minimum.at(smallest, group, node[a:b])
                leader[a:b] = smallest[group]
            linked_rows = leader != node
            yield pa.record_batch([pa.array(leader[linked_rows]), pa.array(node[linked_rows])], ["leader", "node"])

    return join


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75,
                     region_sets: int = 20_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs`.

    Two documents are linked if the Jaccard similarity of their sets of
    `size`-word shingles is at least `percent`; component_id is the smallest key
    that a document reaches through links.  A text that is null or has no word
    is linked with nothing.  Rows with a null key are returned but link only
    with equal sets.  `region_sets` bounds what one task holds, not what is
    compared.  An empty table gives an empty one.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sets = materialize(rows.select("doc", shingle_set("text", size, 1 / 3).alias("s")).select("doc", "s.*"), "shingles")

    sample = sets.where(F.col("doc").isNotNull()).select("doc", F.explode("shingles").alias("h"))
    common = sample.groupBy("h").count().where("count > 1").select("h")
    hits = sample.join(common, "h", "left_semi").groupBy("doc").agg(F.count("*").alias("hits"))
    near = (sets.where("n > 0").join(hits, "doc", "left")
            .where((F.size("shingles") - F.coalesce("hits", F.lit(0))) * 100 <= (100 - percent) * F.col("n"))
            .groupBy("low", "high").agg(F.min("doc").alias("node")))
    near = materialize(near, "near")
    full = (rows.join(near.select(F.col("node").alias("doc"), F.col("low").alias("near_low")).hint("merge"), "doc")
            .select("doc", "near_low", shingle_set("text", size).alias("s")).where("near_low = s.low")
            .select(F.col("doc").alias("node"), "s.n", "s.shingles").dropDuplicates(["node"]))
    full = materialize(full, "near_sets")

    each = full.select("node", "n", F.explode("shingles").alias("h"))
    held = each.groupBy("h").agg(F.count("*").alias("held")).where("held > 1")
    rare_first = F.transform(F.sort_array(F.collect_list(F.struct("held", "h"))), lambda x: x["h"])
    nodes = (each.join(held, "h").groupBy("node", "n").agg(rare_first.alias("shared"))
             .withColumn("windows", F.floor((100 - percent) * F.col("n") / 100) + 1 - (F.col("n") - F.size("shared")))
             .where("windows > 0"))
    nodes = materialize(nodes.withColumn("windows", F.slice("shared", 1, F.col("windows").cast("int"))), "windows")

    regions = components(nodes.select(F.explode("windows").alias("grp"), "node"))
    blocks = regions.groupBy("root").agg(F.ceil(F.count("*") / region_sets).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.when(
        F.col("blocks") == 1, F.xxhash64("root")).otherwise(
        F.xxhash64("root", F.least(mine, other), F.greatest(mine, other))))
    placed = (nodes.join(regions, "node").join(blocks, "root")
              .select(F.explode(pairs).alias("region"), "node", "n", "shared"))
    links = (placed.repartition("region").sortWithinPartitions("region")
             .mapInArrow(_join_regions(percent), "leader long, node long"))
    links = materialize(links, "links")
    groups = components(links.select(F.col("leader").alias("grp"), "node")
                        .union(links.select("leader", F.col("leader").alias("node"))))

    equal = (sets.where("n > 0").groupBy("low", "high").agg(F.min("doc").alias("node"))
             .join(groups, "node", "left").select("low", "high", F.coalesce("root", "node").alias("component_id")))
    return (sets.join(equal, ["low", "high"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs`, with their columns, without those that have a near copy with a
    smaller doc_id in their group.  Of rows with the same doc_id one stays, that
    with the smallest text."""
    name = unused(docs, "copy_of")
    # Both lists of keys are written first: while they are short, Spark then knows it and
    # leaves the texts where they are.
    copies = near_copy_groups(docs).where("component_id != doc_id").select(F.col("doc_id").alias(name)).distinct()
    copies = materialize(copies, "copies")
    kept = docs.join(copies, docs["doc_id"] == copies[name], "left_anti")
    again = docs.groupBy(F.col("doc_id").alias(name)).count().where(F.col("count") > 1).select(name)
    again = materialize(again, "repeated-keys")
    same = F.col("doc_id").eqNullSafe(F.col(name))
    rest = [c for c in docs.columns if c != "doc_id"]
    one = F.min(F.struct("text", *[c for c in rest if c != "text"])).alias(name)
    repeated = kept.join(again, same, "left_semi").groupBy("doc_id").agg(one).select("doc_id", f"{name}.*")
    return kept.join(again, same, "left_anti").unionByName(repeated.select(*docs.columns))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document: five-word shingles, similarity 0.75."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
