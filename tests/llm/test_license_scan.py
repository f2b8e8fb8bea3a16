"""License notices against a brute-force count of shingles.

All texts are made up for these tests, around the notices of the library."""

import random
import re

from quarry.llm.license_scan import NOTICES, find_notices


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _shingles(text, size):
    words = _words(text)
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def _expected(rows, notices):
    found = {}
    for doc_id, text, *_ in rows:
        for name, notice in notices.items():
            size = min(5, len(_words(notice)))
            whole = _shingles(notice, size)
            n = len(whole & _shingles(text, size))
            if whole and n >= 0.75 * len(whole):
                found[doc_id, name] = (n, len(whole))
    return found


def test_notices_found_by_brute_force(spark):
    rng = random.Random(4)

    def filler(n):
        return " ".join("".join(rng.choices("abcdé", k=4)) for _ in range(n))

    texts = [None, "", " \n", "MIT", filler(3000), *NOTICES.values()]
    for notice in NOTICES.values():
        words = notice.split()
        for cut in range(4):
            edited = words[cut:] if cut % 2 else words[:len(words) - cut]
            texts.append(f"{filler(50)}\n# " + "\n# ".join(edited) + f" {filler(400)}")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words).upper())
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notice string, shingles int")
    got = {(r["doc_id"], r["notice"]): (r["n_found"], r["n_shingles"]) for r in find_notices(docs).collect()}
    assert got == _expected(rows, NOTICES)
    assert len(got) > 2 * len(NOTICES)


def test_repeated_rows_and_missing_input(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, NOTICES["MIT mention"])] * 2 + [(3, None)], schema)
    assert [tuple(r)[:2] for r in find_notices(docs).collect()] == [(None, "MIT mention")] * 2
    assert find_notices(docs, {}).count() == 0
    assert find_notices(docs, {"short": "too short", "none": ""}).count() == 0
    assert find_notices(docs, {"short": "mit license"}).count() == 2
    assert find_notices(spark.createDataFrame([], schema)).count() == 0
