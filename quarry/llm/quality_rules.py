"""Quality rules: a decision list learned from labelled text statistics.

Each document is measured once (:func:`measures`).  Sequential covering then
learns rules from the measures of labelled documents: a rule is a conjunction
of thresholds, grown one threshold at a time on one part of the labelled rows
and pruned on the rest; the documents that it rejects are set aside and the
next rule is learned from the others.  The finished list is an ordered Spark
conditional expression, so anyone can read why a document was rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import all_of, unused
from quarry.session import read_table

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
SHARES = {  # name: (count, of what)
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "word_length": ("word_chars", "n_words"),
}


def _is(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


IS_SYMBOL, IS_MARK = _is(SYMBOLS), _is("!?")
IS_CAPITAL = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal one comes earlier, and whether any other is equal."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return later, several


def _measure(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])

    starts, ends, first = bytetext.words(data, bounds)
    hashes = bytetext.SpanHashes(data)
    word_hashes = hashes.of(starts, ends)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    n_lines = np.searchsorted(breaks, bounds[1:]) - np.searchsorted(breaks, bounds[:-1]) + 1
    line_first = np.concatenate([[0], np.cumsum(n_lines)])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = np.flatnonzero(worded)
    owner = bytetext.text_of_items(line_first)[lines].astype(np.uint64)
    again = np.zeros(len(worded), bool)
    again[lines] = _repeats(bytetext.mixed(hashes.of(line_starts[lines], line_ends[lines]) + owner * bytetext.ODD))[0]

    windows, at = bytetext.word_windows(word_hashes, first, 3)
    owner = bytetext.text_of_items(first)[at].astype(np.uint64)
    found = at[_repeats(bytetext.mixed(windows + owner * bytetext.ODD))[1]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[found + k] = True

    return [np.diff(first), per_text(bytetext.IS_WORD[data] & STARTS_CHAR[data], bounds),
            per_text(IS_SYMBOL[data], bounds), per_text(again, line_first), per_text(covered, first), n_lines,
            per_text(IS_CAPITAL[data], bounds), per_text(IS_MARK[data], bounds)]


def _measure_texts(texts: pa.Array) -> pa.Array:
    parts = [_measure(data, bounds) for _, data, bounds in bytetext.blocks(texts)]
    columns = [np.concatenate([p[i] for p in parts]) if parts else [] for i in range(len(COUNTS))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def measures(text: str | Column) -> Column:
    """Struct of counts of a whole text: words and their code points, symbols,
    lines, lines equal to an earlier one, words in three-word windows found
    twice or more, capitals, and exclamation or question marks.  A null text
    counts as empty."""
    udf = F.arrow_udf(_measure_texts, "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    return udf.asNondeterministic()(text)


def shares(measured: Column) -> dict[str, Column]:
    """The rates that rules test; null where there is nothing to count."""
    return {k: F.try_divide(measured[a], measured[b]) for k, (a, b) in SHARES.items()}


def base_failed(measured: Column) -> Column:
    """Too short (under 50 words), or over half of the words repeated."""
    n = measured["n_words"]
    return (n < 50) | (100 * measured["n_repeat_words"] > 50 * n)


@dataclass(frozen=True)
class Threshold:
    share: str
    above: bool
    value: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.share] > self.value if self.above else rows[self.share] <= self.value

    def column(self, by_name: dict[str, Column]) -> Column:
        share = by_name[self.share]
        return F.coalesce(share > self.value if self.above else share <= self.value, F.lit(False))


Rule = tuple[Threshold, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for t in rule:
        out &= t.holds(rows)
    return out


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the threshold with the largest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in rows.items():
            cuts = np.unique(np.nanquantile(values[inside & bad], np.linspace(0, 1, 41)))
            for above in (True, False):
                for cut in cuts:
                    t = Threshold(name, above, float(np.nextafter(cut, -np.inf) if above else cut))
                    now = inside & t.holds(rows)
                    q = (now & bad).sum()
                    if q and (g := q * (np.log2(q / now.sum()) - np.log2(p / (p + n)))) > gain:
                        best, gain = t, g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, support: int = 5,
                most: int = 12) -> list[Rule]:
    """Ordered rules that reject rows marked `bad`, from arrays of shares.

    Every third row prunes what the others have grown.  A rule is taken if at
    least `support` held-back or grown rows fall under it and `precision` of
    them are bad; learning stops at the first rule that fails this, or after
    `most` rules.  No rows, or none that is bad, give no rules.
    """
    rows = {k: np.nan_to_num(v.astype(float)) for k, v in rows.items()}
    left, rules = np.ones(len(bad), bool), []
    pruning = np.arange(len(bad)) % 3 == 2
    while len(rules) < most:
        grow = left & ~pruning
        if not (grow & bad).any():
            break
        rule = _grow({k: v[grow] for k, v in rows.items()}, bad[grow])
        held = {k: v[left & pruning] for k, v in rows.items()}

        def worth(r: Rule, held=held, truth=bad[left & pruning]) -> tuple[float, int]:
            inside = _covered(r, held, len(truth))
            p, n = (inside & truth).sum(), (inside & ~truth).sum()
            return ((p - n) / max(1, p + n), -len(r))

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        inside = _covered(rule, rows, len(bad)) & left
        if not rule or inside.sum() < support or (inside & bad).sum() < precision * inside.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rejecting_rule(rules: list[Rule], measured: Column) -> Column:
    """Number (from 1) of the first rule that a document meets, null if none."""
    by_name = shares(measured)
    out = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        out = F.when(all_of([t.column(by_name) for t in rules[k - 1]]), F.lit(k)).otherwise(out)
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              sample_rows: int = 10_000) -> list[Rule]:
    """Rules learned from `labels` (key, quality 0 or 1) of `docs`.

    At most `sample_rows` labelled keys take part, chosen by a hash of the key;
    with fewer labels all do.  Rows without a key or a quality are left out.
    """
    chosen = (labels.select(F.col(key).alias("labelled"), (F.col("quality") == 0).alias("bad")).dropna()
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))
    measured = (docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
                .join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
                .select("id", "bad", measures("body").alias("m")))
    sample = (measured.where(~base_failed(F.col("m")))
              .select("id", "bad", *[c.alias(k) for k, c in shares(F.col("m")).items()])
              .toPandas().sort_values("id"))
    return learn_rules({k: sample[k].to_numpy(float) for k in SHARES}, sample["bad"].to_numpy(bool))


def judged(docs: DataFrame, rules: list[Rule], text: str = "text") -> tuple[DataFrame, str]:
    """`docs` with one more column, whose name is returned too: a struct of the
    measures, base_failed, the rejecting rule and kept."""
    name = unused(docs, "quality_verdict")
    m = F.col(name)
    return docs.withColumn(name, measures(text)).withColumn(name, F.struct(
        *[m[c].alias(c) for c in COUNTS], base_failed(m).alias("base_failed"),
        rejecting_rule(rules, m).alias("rule"))).withColumn(name, m.withField(
            "kept", ~m["base_failed"] & m["rule"].isNull())), name


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, with their columns, that no quality rule rejects."""
    rows, verdict = judged(docs, fit_rules(docs, labels))
    return rows.where(F.col(verdict)["kept"]).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, by rules learned from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    rows, verdict = judged(docs, fit_rules(docs, read_table(spark, tables_dir, "labels")))
    return rows.select("doc_id", *[F.col(verdict)[c].alias(c) for c in
                                   (*COUNTS[:5], "base_failed", "kept", "rule", *COUNTS[5:])])
