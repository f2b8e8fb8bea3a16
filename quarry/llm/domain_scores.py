"""Cross-entropy difference: how much a text resembles a chosen kind of text.

Two word-bigram models are counted over the corpus, one on the target documents
and one on all documents, with the same vocabulary and smoothing.  The score of
a document is its loss per word under the background model minus that under the
target model; high scores mark text like the target.

Every word and every pair of neighbouring words of the corpus has counts of its
own, so the models grow with the corpus and no task may hold one whole:

1. Texts are gathered into blocks, in which words are numbered.
2. Each block sends its distinct words and pairs with their counts, cut into
   parts by hash.  The task of a part adds up the counts of all blocks and
   answers each block with the totals of what it shares with others.
3. Each block computes the losses of its texts from its own counts and the answers.

Parts, and then blocks, take turns in a few rounds, so that the shuffled rows of
one round are gone before the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.near_copies import LOWER
from quarry.llm.tables import unused, whole_groups
from quarry.session import materialize, read_table

BLOCK_BYTES = 1 << 21
#: A block is a row of some megabytes.  Parquet's own limits count on small rows, so
#: that readers would hold a hundred blocks at once.
SMALL_GROUPS = {"parquet.block.size": 1 << 23, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 4}
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Words have odd hashes and pairs even ones.  This one stands for the start of a text.
START = np.uint64(1)


def _lists(values: np.ndarray | pa.Array, ends: np.ndarray | None = None) -> pa.Array:
    """A column of lists that end at `ends`, or with a single list of all values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    ends = [len(values)] if ends is None else ends
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to blocks: the sorted hashes of their words, the number of each
    running word among them, and where each text starts."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, data, bounds in bytetext.blocks(batch["text"], BLOCK_BYTES):
            data = LOWER[data]
            starts, ends, first = bytetext.words(data, bounds)
            words, at = np.unique(bytetext.SpanHashes(data).of(starts, ends) | START, return_inverse=True)
            texts = batch.slice(row, len(bounds) - 1)
            yield pa.record_batch(
                [pa.array([block]), _lists(texts["doc_id"]), _lists(texts["target"]), _lists(first.astype(np.int32)),
                 _lists(words.view(np.int64)), _lists(at.astype(np.int32)), pa.array([len(words) + len(at)])],
                ["block", "ids", "target", "first", "words", "at", "size"])
            block += 1


class Block:
    """The distinct pairs and words of a block.

    `items` are their sorted hashes.  `word` and `before` give, for each pair, the
    places of its words among the items, and `pair` its own.  `pair_at` is the
    number of the pair that ends with each running word.
    """

    def __init__(self, words: np.ndarray, at: np.ndarray, first: np.ndarray):
        words = np.append(words.view(np.uint64), START)
        start = len(words) - 1
        before = np.append(start, at[:-1])[:len(at)].astype(np.int64)
        self.opening = first[:-1][np.diff(first) > 0]
        before[self.opening] = start
        pairs, self.pair_at = np.unique(before * len(words) + at, return_inverse=True)
        before, word = np.divmod(pairs, len(words))
        hashes = bytetext.mixed(words[before] * bytetext.ODD + words[word]) & ~START
        order = np.argsort(np.concatenate([hashes, words]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.items = np.concatenate([hashes, words])[order]
        self.pair, places = place[:len(pairs)], place[len(pairs):]
        self.word, self.before, self.start = places[word], places[before], places[start]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each item occurs at the running words that are `chosen`."""
        n = np.zeros(len(self.items), np.int64)
        pairs = np.bincount(self.pair_at[chosen], minlength=len(self.pair))
        n[self.pair] = pairs
        n += np.bincount(self.word, pairs, len(n)).astype(np.int64)
        n[self.start] = chosen[self.opening].sum()
        return n

    def both_counts(self, first: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`counts` for all texts and for those that are a `target`."""
        return self.counts(np.ones(len(self.pair_at), bool)), self.counts(np.repeat(target, np.diff(first)))


def _send_counts(parts: int, low: int, high: int):
    """Blocks to one row for each part of the hashes from `low` to below `high`:
    where its items begin in the block, and their hashes and counts."""
    limits = np.array([k * 2**64 // parts for k in range(low, min(high + 1, parts))], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words, at, first, target = (batch[c][row].values.to_numpy(zero_copy_only=False)
                                            for c in ("words", "at", "first", "target"))
                block = Block(words, at, first)
                cuts = np.searchsorted(block.items, limits)
                cuts = np.append(cuts, len(block.items)) if high == parts else cuts
                some, sent = np.flatnonzero(np.diff(cuts)), slice(cuts[0], cuts[-1])
                ends = cuts[1:][some] - cuts[0]
                yield pa.record_batch(
                    [pa.array(low + some), pa.array(np.full(len(some), batch["block"][row].as_py())),
                     pa.array(cuts[:-1][some].astype(np.int32)), _lists(block.items.view(np.int64)[sent], ends),
                     *(_lists(n.astype(np.int32)[sent], ends) for n in block.both_counts(first, target))],
                    ["part", "block", "begin", "items", "n", "n_target"])

    return send


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by part to the totals of all blocks, for the items (`at`, their
    places in the block) of which other blocks have some too.  The first row of
    each batch also tells how many different words its parts have, and how many
    running ones in all and in target documents."""
    for sent in whole_groups(batches, "part", 1):
        if not len(sent):
            continue
        lists = sent["items"].combine_chunks()
        items, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        sizes = lists.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        own = [sent[c].combine_chunks().flatten().to_numpy() for c in ("n", "n_target")]
        is_word = (items & 1).astype(bool)
        totals = [np.bincount(code, n, len(items)).astype(np.int64) for n in own]
        shared = np.flatnonzero(totals[0][code] != own[0])
        at = np.arange(len(code)) + np.repeat(sent["begin"].to_numpy() - ends + sizes, sizes)
        kept = np.searchsorted(shared, ends)
        sums = [np.append(x, np.zeros(len(sent) - 1, np.int64)) for x in (is_word.sum(), *(t[is_word].sum() for t in totals))]
        yield pa.record_batch([sent["block"].combine_chunks(), _lists(at[shared].astype(np.int32), kept),
                               *(_lists(t[code[shared]], kept) for t in totals), *map(pa.array, sums)],
                              ["block", "at", "n", "n_target", "words", "running", "running_target"])


def _score_blocks(words: int, running: int, running_target: int, weight: float):
    """Blocks with the totals of what they share to the losses of their texts."""

    def score(blocks: pa.Table, shared: pa.Table) -> pa.Table:
        out = []
        for row in range(len(blocks)):
            hashes, at, first, target = (blocks[c][row].values.to_numpy(zero_copy_only=False)
                                         for c in ("words", "at", "first", "target"))
            block = Block(hashes, at, first)
            places = shared["at"].combine_chunks().flatten().to_numpy()
            n = np.diff(first).astype(np.int64)
            losses = []
            for count, column, total in zip(block.both_counts(first, target), ("n", "n_target"), (running, running_target)):
                count[places] = shared[column].combine_chunks().flatten().to_numpy()
                single = count + 1.0
                loss = -np.log((count[block.pair] + weight * single[block.word] / (total + words))
                               / (single[block.before] + weight))
                sums = np.concatenate([[0.0], np.cumsum(loss[block.pair_at])])
                losses.append(pa.array(np.diff(sums[first]) / np.maximum(n, 1)))
            out.append(pa.table([blocks["ids"][row].values, pa.array(n), *losses],
                                ["doc_id", "n_words", "background_loss", "target_loss"]))
        return pa.concat_tables(out)

    return score


def score_documents(docs: DataFrame, is_target: DataFrame, weight: float = 50.0, part_items: int = 1 << 19,
                    rounds: int = 4) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) of every row of `docs`.

    `is_target` holds the doc_id of every target document.  Losses are means
    over the words of the whole text, in nats.  A text that is null or has no word scores 0.
    The chance of a word after another is the count of the pair, smoothed by
    `weight` times the part of the word, counted once more than it occurs, in
    all words; the start of a text counts as a word.  Without target documents
    the target model is uniform.  `part_items` bounds what one task holds, and
    `rounds` divides what is on disk at a time; neither changes what is counted.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    mark = unused(docs, "target")
    chosen = is_target.select("doc_id").distinct().withColumn(mark, F.lit(True))
    texts = (docs.join(chosen, "doc_id", "left")
             .select("doc_id", "text", F.coalesce(mark, F.lit(False)).alias("target")))
    blocks = materialize(texts.mapInArrow(
        _number_words, f"block long, ids array<{kind}>, target array<boolean>, first array<int>, words array<long>, "
                       "at array<int>, size long"), "word_blocks", **SMALL_GROUPS).withColumn("turn", F.pmod(F.xxhash64("block"), F.lit(rounds)))
    parts = max(rounds, -(-(blocks.agg(F.sum("size")).first()[0] or 1) // part_items))
    # Python gets a few blocks at a time.
    spark, before = docs.sparkSession, docs.sparkSession.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "8")
    try:
        added = [materialize(
            blocks.select("block", "target", "first", "words", "at")
            .mapInArrow(_send_counts(parts, k * parts // rounds, (k + 1) * parts // rounds),
                        "part long, block long, begin int, items array<long>, n array<int>, n_target array<int>")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(_add_counts, "block long, at array<int>, n array<long>, n_target array<long>, "
                                     "words long, running long, running_target long"), "word_counts") for k in range(rounds)]
    finally:
        spark.conf.set(BATCH_ROWS, before)
    totals = reduce(DataFrame.unionByName, added)
    sums = [n or 0 for n in totals.agg(F.sum("words"), F.sum("running"), F.sum("running_target")).first()]
    totals = totals.withColumn("turn", F.pmod(F.xxhash64("block"), F.lit(rounds)))
    losses = []
    for k in range(rounds):
        # A task holds one block and its totals at a time.
        shared = totals.where(F.col("turn") == k).select("block", "at", "n", "n_target")
        scored = (blocks.where(F.col("turn") == k).select("block", "ids", "target", "first", "words", "at").groupBy("block")
                  .cogroup(shared.groupBy("block"))
                  .applyInArrow(_score_blocks(*sums, weight), f"doc_id {kind}, n_words long, background_loss double, target_loss double"))
        losses.append(materialize(scored, "losses"))
    losses = reduce(DataFrame.unionByName, losses).select("doc_id", "n_words", "target_loss", "background_loss")
    return losses.withColumn("score", F.col("background_loss") - F.col("target_loss"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness of every document to those labelled good and not toxic."""
    labels = read_table(spark, tables_dir, "labels")
    return score_documents(read_table(spark, tables_dir, "documents"), labels.where("quality = 1 and toxic = 0"))
