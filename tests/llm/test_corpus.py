"""Corpus operators against brute-force versions, on small tables built here.

All texts are made up for these tests."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.llm import (domain_scores, language, near_copies, packing, pieces, quality_rules, repeats, sharding,
                        top_scores)
from quarry.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 7))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = text(120), text(30)
    near = base.split()
    near[60] = "changed"
    return [base, " ".join(near), base, None, "", "   \n\t", "one", "one", "two words", text(200) + passage, passage + text(9),
            text(6000), "x" * 300, "x" * 120, text(60).upper(), "a\nb\na\na b\n", passage[:49], passage[:50]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "xx" if i % 2 else None, "s", None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("phrases_a_group", [repeats.PHRASES, 2])
def test_passages_found_by_brute_force(docs, phrases_a_group):
    rows, name = repeats.without_repeats(docs.repartition(5), phrases_a_group=phrases_a_group)
    got = {r["doc_id"]: r[name] for r in rows.collect()}
    first = {}
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        body, gone = (r["text"] or "").encode(), set()
        for k in range(len(body) - 49):
            if first.setdefault(body[k:k + 50], r["doc_id"]) < r["doc_id"]:
                gone.update(range(k, k + 50))
        kept = bytes(b for k, b in enumerate(body) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        row = got[r["doc_id"]]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (
            len(body), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_near_copies_found_by_brute_force(docs):
    got = _by_id(near_copies.near_copy_groups(docs))
    sets = {}
    for r in docs.collect():
        w = (r["text"] or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[r["doc_id"]] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert {d: (len(s), root[d]) for d, s in sets.items()} == {
        d: (r["n_shingles"], r["component_id"]) for d, r in got.items()}


def test_linked_agrees_with_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.permutation(200)[:60]
    sets = [np.unique(np.append(rng.choice(base, 60 - k % 12, replace=False), 200 + rng.integers(0, 50, k % 9)))
            for k in range(60)]
    bounds = np.cumsum([0, *map(len, sets)])
    got = near_copies.linked(np.diff(bounds), bounds, np.concatenate(sets), 75)
    want = list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(a):
                common = len(np.intersect1d(sets[a], sets[b]))
                if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    want[a] = want[b] = min(want[a], want[b])
    assert len({*zip(got.tolist(), want)}) == len({*got.tolist()}) == len({*want})


def test_packing_fills_sequences_without_gaps(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, file, capacity=256).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(file)
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in rows if p["doc_id"] == r["doc_id"])
        assert mine == [(k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256])) for k in range(0, len(ids), 256)]
    ends = {}
    for p in sorted(rows, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(ends.values()) // 256) + 1


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sp, got = SentencePieceProcessor(model_file=file), _by_id(pieces.encode_documents(docs, file))
    for r in docs.collect():
        assert got[r["doc_id"]]["ids"] == sp.encode(r["text"] or "") and got[r["doc_id"]]["same_text"]


def test_shards_move_only_into_the_new_one(docs):
    rows = sharding.shard_documents(docs.union(docs), 4).collect()
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    for s in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_measures_and_rules(docs):
    m = _by_id(docs.select("doc_id", quality_rules.measures("text").alias("m")).select("doc_id", "m.*"))
    assert (m[45]["n_words"], m[45]["n_dup_lines"]) == (5, 1)
    assert m[9]["n_words"] == m[12]["n_words"] == 0
    bad = np.arange(300) % 5 == 0
    rules = quality_rules.learn_rules({"symbol_share": np.where(bad, 0.4, 0.01)}, bad)
    assert len(rules) == 1 and rules[0][0].above
    assert quality_rules.learn_rules({"symbol_share": np.zeros(0)}, np.zeros(0, bool)) == []


def test_languages_on_held_out_text(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ung", "ein", "ber"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)), k, "s", 0)
            for i, k in enumerate(["aa", "bb"] * 40)] + [(90, None, None, "s", 0), (91, "12 !?", "aa", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    parser = language.fit_languages(docs.where("doc_id < 40"))
    guess = _by_id(docs.select("doc_id", language.predicted_language("text", parser).alias("g")))
    assert all(guess[i]["g"]["lang"] == k for i, _, k, _, _ in rows[:80])
    assert {guess[90]["g"]["lang"], guess[91]["g"]["lang"]} == {"und"}


def test_top_scores_with_ties_and_broken_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 8]) for i in range(300)]
    rows += [(300, None), (301, [0.1, None, 0.2, 0.3]), (302, [float("nan")] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_scores.top_inner_products(df, F.col("vec_id") % 50 == 0, 10, shard_rows=90).collect()
    whole = np.floor(np.array([v for _, v in rows[:300]]) * 1024)
    for q in range(0, 300, 50):
        want = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:10]
        assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_scores_prefer_the_target(spark):
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * 20, None, None, None) for i in range(40)]
    docs = spark.createDataFrame([*rows, (99, None, None, None, None)], SCHEMA)
    got = _by_id(domain_scores.score_documents(docs, docs.where("doc_id % 4 = 1")))
    assert min(got[i]["score"] for i in range(1, 40, 2)) > max(got[i]["score"] for i in range(0, 40, 2))
    assert got[99]["score"] == 0


@pytest.mark.parametrize("part_items", [50, 1 << 19])
def test_scores_count_every_word_and_pair(spark, part_items):
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.3)) % 200_000}" for _ in range(300)) for _ in range(240)]
    texts += [None, "", "one", "One one", texts[0]]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(7, "twice", None, None, None)], SCHEMA)
    words = {i: ["", *(t or "").lower().split()] for i, t in enumerate(texts)}
    models = []
    for ids in ([i for i in words if i % 3 == 0], [*words, None]):
        runs = [["", "twice"] if i is None else words[i] for i in ids]
        models.append((Counter(w for r in runs if len(r) > 1 for w in r), Counter(p for r in runs for p in zip(r, r[1:]))))
    (_, _), (vocabulary, _) = models

    def loss(run, single, pairs):
        total = sum(single.values()) + len(vocabulary)
        chances = [(pairs[v, w] + 50 * (single[w] + 1) / total) / (single[v] + 51) for v, w in zip(run, run[1:])]
        return -sum(map(math.log, chances)) / max(1, len(chances))

    got = domain_scores.score_documents(docs, docs.where("doc_id % 3 = 0"), part_items=part_items).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        run = ["", "twice"] if r["doc_id"] == 7 and r["n_words"] == 1 else words[r["doc_id"]]
        assert r["n_words"] == len(run) - 1
        assert [r["target_loss"], r["background_loss"]] == pytest.approx([loss(run, *m) for m in models])


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(4, text), (4, text), (4, text), (9, text + " more"), (5, "other"), (5, "alone"), (6, None), (None, "x"), (None, "x")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA))
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == [("4", text), ("5", "alone"), ("6", None), ("None", "x")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_copies.keep_one_of_each(none).count() == 0
    assert repeats.cut_repeats(none).count() == 0
    assert language.keep_known_language(none).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert domain_scores.score_documents(none, none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_blocks_of_words_are_written_in_small_row_groups(spark):
    # Readers hold a row group at a time.
    wide = spark.range(0, 12, 1, 1).select("id", F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda k: F.xxhash64(k, "id")).alias("words"))
    (file,) = materialize(wide, "wide", **domain_scores.SMALL_GROUPS).inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert max(groups.row_group(k).total_byte_size for k in range(groups.num_row_groups)) < 1 << 24
