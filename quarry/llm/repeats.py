"""Removing long passages that an earlier document already holds.

A byte is removed if it lies in a string of `length` bytes that also starts in a
document with a smaller id.  Strings are found by prefix-free parsing:

1. A rolling hash picks in every string of `length` bytes one trigger, the short
   window with the smallest hash.  Neighbouring strings mostly share theirs, so
   the text falls into overlapping phrases, one for each trigger.  Equal strings
   have equal triggers wherever they stand.
2. Triggers that occur in a single document are dropped, and with them nearly
   all text that is not repeated.
3. The other phrases form a dictionary in which each distinct phrase stands
   once, with the smallest id that holds it.  The sorted suffixes of the
   dictionary bring equal strings together and give the first document of each.
4. The parse, the phrases of each document in order, carries this back to the
   documents.

A trigger with more phrases than one task should hold has its phrases dealt to
several groups.  Each group settles what it can and passes on the strings of which
it holds no earlier document, one row for each place; these meet by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import unused, whole_groups
from quarry.session import materialize, read_table

TRIGGER = 16
LAST = 2**63 - 1
PLACE = np.uint64((1 << 26) - 1)
# A place holds, from the lowest bit: the further starts of the phrase (6 bits), the
# distance to its trigger (6), its first start (31), its group if the trigger is dealt (20).
START, GROUP_AT, GROUPS = (1 << 31) - 1, 43, (1 << 20) - 1
PHRASES = 30_000
SPAN_NAMES = ["doc", "start", "end", "string"]


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trigger, first start, last start) of every run of neighbouring strings
    of `length` bytes that share a trigger and a text."""
    grams = bytetext.SpanHashes(data).windows(TRIGGER)
    low = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, step = length - TRIGGER + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if step < width:
        low = np.minimum(low[:step - width], low[width - step:])
    at = (low & PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:len(at)] == text[length - 1:]
    change = (at[1:] != at[:-1]) | (text[1:len(at)] != text[:len(at) - 1])
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= change | ~inside[:-1]
    closes[:-1] &= change | ~inside[1:]
    first = np.flatnonzero(opens)
    return at[first], first, np.flatnonzero(closes)


def _joined(start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans, ordered by owner and start, with those that touch made one."""
    if not len(start):
        return start, end, owner
    new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > end[:-1]))
    first = np.flatnonzero(new)
    return start[first], end[np.append(first[1:], len(start)) - 1], owner[first]


def _parse(length: int):
    """Texts to triggers (trigger, doc, place).

    A phrase that a smaller id of the same batch holds needs no search: it
    becomes part of a finished span (end, doc, -1 - start), so large groups of
    copies leave one row a batch.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc"].to_numpy()
            parts = []
            for row, data, bounds in bytetext.blocks(batch["text"]):
                if len(data) < length:
                    continue
                pieces = [(0, len(data))] if len(data) <= PLACE else [
                    (a, min(len(data), a + int(PLACE))) for a in range(0, len(data) - length + 1, int(PLACE) - length + 1)]
                for a, b in pieces:
                    at, first, last = _runs(data[a:b], np.clip(bounds - a, 0, b - a), length)
                    hashes = bytetext.SpanHashes(data[a:b])
                    text = np.searchsorted(bounds, first + a, "right") - 1
                    parts.append((hashes.of(at, at + TRIGGER), hashes.of(first, last + length), text + row,
                                  first + a - bounds[text], at - first, last - first))
            if not parts:
                continue
            trigger, phrase, text, start, ahead, more = (np.concatenate(x) for x in zip(*parts))
            doc = ids[text]
            order = np.lexsort((doc, phrase))
            new = np.append(True, phrase[order][1:] != phrase[order][:-1])
            smallest = np.empty(len(doc), np.int64)
            smallest[order] = doc[order][new][np.cumsum(new) - 1]
            known = smallest < doc
            a, b, owner = _joined(start[known], (start + more + length)[known], text[known])
            yield pa.record_batch([
                pa.array(np.concatenate([trigger[~known].view(np.int64), b])),
                pa.array(np.concatenate([doc[~known], ids[owner]])),
                pa.array(np.concatenate([(4096 * start + 64 * ahead + more)[~known], -1 - a]))], ["trigger", "doc", "place"])

    return parse


def _phrases(length: int):
    """Texts with the places of their shared triggers to the phrases there."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at:at + 256]
                docs, places, bodies = [], [], []
                for text, doc, found in zip(part["text"], part["doc"].to_pylist(), part["found"]):
                    text = (text.as_py() or "").encode()
                    for place in found.values.to_pylist():
                        size = (place & 63) + length
                        start = place >> 12 & START
                        body = text[start:start + size]
                        if len(body) == size:
                            docs.append(doc)
                            places.append(place)
                            bodies.append(body)
                yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(places, pa.int64()),
                                       pa.array(bodies, pa.binary())], ["doc", "place", "phrase"])

    return cut


def first_documents(phrases: pa.Array, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest `doc` of each string of `length` bytes in `phrases`, one
    string after the other, the strings, and where each phrase's begin."""
    coded = phrases.dictionary_encode()
    code, words = coded.indices.to_numpy(), coded.dictionary.cast(pa.large_binary())
    holder = np.full(len(words), LAST)
    np.minimum.at(holder, code, doc)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    counts = np.diff(offsets) - length + 1
    begin = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(words)), counts)
    starts = offsets[owner] + np.arange(len(owner)) - begin[owner]
    suffixes = np.ones((len(starts), length + 1), np.uint8)
    suffixes[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    suffixes = suffixes.view(f"S{length + 1}").ravel()
    order = np.argsort(suffixes)
    new = np.append(True, suffixes[order][1:] != suffixes[order][:-1])
    first = np.empty(len(order), np.int64)
    first[order] = np.minimum.reduceat(holder[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    return first, suffixes, begin[code]


def _resolve(length: int):
    """Phrases, sorted by group, to the spans that smaller ids of the group hold.
    Of dealt triggers, the strings without such an id follow, each with its start."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "trigger", PHRASES):
            if not len(table):
                continue
            doc, place = table["doc"].to_numpy(), table["place"].to_numpy()
            first, strings, begin = first_documents(table["phrase"].combine_chunks(), doc, length)
            counts = (place & 63) + 1
            row = np.repeat(np.arange(len(doc)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            held = first[begin[row] + nth] < doc[row]
            start = (place >> 12 & START)[row] + nth
            a, b, owner = _joined(start[held], start[held] + length, row[held])
            yield pa.record_batch([pa.array(doc[owner]), pa.array(a), pa.array(b), pa.nulls(len(a), pa.binary())], SPAN_NAMES)
            open_ = np.flatnonzero(~held & (place >> GROUP_AT > 0)[row])
            for part in np.array_split(open_, len(open_) // 100_000 + 1):
                yield pa.record_batch([pa.array(doc[row[part]]), pa.array(start[part]), pa.array(start[part] + length),
                                       pa.array([x[:length] for x in strings[begin[row[part]] + nth[part]].tolist()],
                                                pa.binary())], SPAN_NAMES)

    return resolve


def repeated_spans(docs: DataFrame, length: int = 50, phrases_a_group: int = PHRASES) -> DataFrame:
    """Spans (doc, start, end), in bytes of the UTF-8 text, of the columns doc
    and text of `docs` that are to be removed.  Spans may overlap.  A trigger with
    more than `phrases_a_group` phrases is dealt to groups of about that size."""
    # Finished spans need no partner: mixing their row into the key spreads them.
    finished, mixed = F.col("place") < 0, F.col("trigger").bitwiseXOR(F.xxhash64("doc", "place"))
    rows = (docs.mapInArrow(_parse(length), "trigger long, doc long, place long")
            .withColumn("trigger", F.when(finished, mixed).otherwise(F.col("trigger"))))
    by_trigger = Window.partitionBy("trigger")
    groups = F.least(F.ceil(F.col("phrases") / phrases_a_group), F.lit(GROUPS))
    group = F.when(groups > 1, 1 + F.pmod(F.xxhash64("doc", "place"), groups)).otherwise(0)
    shared = materialize(
        rows.withColumns({"first": F.min("doc").over(by_trigger), "last": F.max("doc").over(by_trigger),
                          "phrases": F.count("*").over(by_trigger)})
        .where(finished | (F.col("first") < F.col("last")))
        .select("doc", F.when(finished, F.col("place")).otherwise(F.col("place") + F.shiftleft(group, GROUP_AT)).alias("place"),
                F.when(finished, mixed).alias("end")), "shared_triggers")
    found = shared.where("place >= 0").groupBy("doc").agg(F.collect_list("place").alias("found"))
    phrases = docs.join(found.hint("merge"), "doc").mapInArrow(_phrases(length), "doc long, place long, phrase binary")
    ahead = F.shiftright("place", 6).bitwiseAND(63).cast("int") + 1
    trigger = F.xxhash64(F.substring("phrase", ahead, F.lit(TRIGGER)), F.shiftright("place", GROUP_AT))
    searched = (phrases.repartition(trigger).withColumn("trigger", trigger).sortWithinPartitions("trigger")
                .mapInArrow(_resolve(length), "doc long, start long, end long, string binary"))
    spans = materialize(searched.union(shared.where(finished).select(
        "doc", (-1 - F.col("place")).alias("start"), "end", F.lit(None).cast("binary"))), "repeated_spans")
    dealt = (spans.where("string is not null").withColumn("first", F.min("doc").over(Window.partitionBy("string")))
             .where("first < doc"))
    return spans.where("string is null").select("doc", "start", "end").union(dealt.select("doc", "start", "end"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        text, merged = (text.as_py() or "").encode(), []
        for s in sorted((s["start"], min(s["end"], len(text))) for s in found.as_py() or []):
            if merged and s[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], s[1])
            elif s[0] < s[1]:
                merged.append(list(s))
        ends = [0, *(b for _, b in merged)]
        kept = b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in merged), len(text)]))
        rows.append((len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(),
                     kept.decode(errors="ignore")))
    columns = zip(*rows) if rows else ([],) * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                    phrases_a_group: int = PHRASES) -> tuple[DataFrame, str]:
    """`docs` with one more column, whose name is returned too: a struct
    (n_bytes, n_removed, n_spans, kept_sha256, kept) of each text without its
    repeated bytes.

    A null text counts as empty.  A null key counts as larger than all others.
    Rows with the same key are one document: none is a repeat of another, and
    what is cut from one is cut at the same place from all.  `kept` leaves out
    characters of which only some bytes remain; the hash covers all bytes.
    """
    result, doc, spans = (unused(docs, n) for n in ("without_repeats", "order_key", "repeated"))
    keyed = docs.withColumn(doc, F.coalesce(F.col(key).cast("long"), F.lit(LAST)))
    found = (repeated_spans(keyed.select(F.col(doc).alias("doc"), F.col(text).alias("text")), length, phrases_a_group)
             .groupBy(F.col("doc").alias(doc)).agg(F.collect_list(F.struct("start", "end")).alias(spans)))
    udf = F.arrow_udf(_cut, "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string, kept: string>")
    return (keyed.join(found.hint("merge"), doc, "left").withColumn(result, udf.asNondeterministic()(text, F.col(spans)))
            .drop(doc, spans)), result


def cut_repeats(docs: DataFrame) -> DataFrame:
    """`docs`, with their columns, after their repeated passages were cut out."""
    rows, result = without_repeats(docs)
    return rows.withColumn("text", F.when(F.col("text").isNotNull(), F.col(result)["kept"])).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that
    documents with smaller ids hold."""
    rows, result = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", *[F.col(result)[c].alias(c) for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])
