"""Languages learned from long texts, and texts that are in none of them."""

import random

import numpy as np

from quarry.llm import language

SCHEMA = "doc_id long, text string, lang string, source string, LANGUAGE_GUESS int"
PARTS = {"aa": ["ka", "to", "ri", "mu", "se", "no"], "bb": ["sch", "ung", "ein", "ber", "ach", "lich"],
         "cc": ["kes", "mir", "obn", "tuc", "gra", "hes"]}


def _text(rng, name, words):
    return " ".join("".join(rng.choices(PARTS[name], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_only_long_texts_are_learned(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, k, 2_000 if k == "bb" else 60), k, None, 1) for i, k in enumerate(["aa", "bb"] * 45)]
    docs = spark.createDataFrame(rows, SCHEMA)
    parser = language.fit_languages(docs)
    assert parser.languages == ["aa", "bb"]
    got = docs.select("lang", language.predicted_language("text", parser)["lang"].alias("found")).collect()
    assert all(r["lang"] == r["found"] for r in got)


def test_text_in_no_learned_language_goes(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, k, 80), k, None, 1) for i, k in enumerate(["aa", "bb"] * 45)]
    rows += [(200 + i, _text(rng, "cc", 80), None, None, 1) for i in range(5)] + [(300, None, "aa", None, 1), (301, "12 ?", "aa", None, 1)]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    kept = language.keep_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([0, *range(90)])


def test_phrases_are_longest_matches():
    sample = b"banana bandana cabana"
    parser = language.CrossParser({"x": sample})
    seen = {sample[a:b] for a in range(len(sample)) for b in range(a, len(sample) + 1)}
    rng = random.Random(1)
    for _ in range(50):
        text = bytes(rng.choice(b"band c") for _ in range(rng.randint(1, 60))).replace(b"  ", b" ").replace(b"  ", b" ")
        phrases, start = 1, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in seen:
                phrases, start = phrases + 1, end - 1
        assert parser.phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0, 0] == phrases
