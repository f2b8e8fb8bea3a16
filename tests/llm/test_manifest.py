"""The manifest against a plain recursive version, on rows made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """(top, siblings of each node on the way to it) by plain levels."""
    proofs, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        tops, merged = [], []
        for k in range(0, len(nodes), 3):
            run = nodes[k:k + 3]
            for n in range(len(run)):
                for leaf in groups[k + n]:
                    proofs[leaf] += run[:n] + run[n + 1:]
            tops.append(_hash(run))
            merged.append(sum(groups[k:k + 3], []))
        nodes, groups = tops, merged
    return nodes[0], proofs


def _expected(rows):
    def leaf(row):
        return _hash(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append((row[0], leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: _tree([h for _, h in sources[s]]) for s in order}
    root, above = _tree([tops[s][0] for s in order])
    return sorted((str(key), h, tops[s][0], root, _hash(proof + up)) for s, up in zip(order, above)
                  for (key, h), proof in zip(sources[s], tops[s][1]))


@pytest.mark.parametrize("sizes", [[1], [3, 1, 4, 10], [800, 1, 2]])
def test_hashes_equal_the_plain_version(spark, sizes):
    names = [None, "", "é", "b"]
    rows = [(k * 7 % 1009, names[s], None if k % 11 == 0 else "x\n" * (k % 5)) for s, n in enumerate(sizes) for k in range(n)]
    if sizes[0] == 3:
        rows += [(None, None, "a"), (7, None, "twice"), (7, None, "twice"), (7, None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("place", F.lit("unused"))
    out = manifest.manifest(docs, COLUMNS, "source", "doc_id", received=["doc_id", "source", F.replace("text", F.lit("\n"), F.lit(""))])
    got = out.select("*", manifest.proof_hash("proof").alias("p")).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["p"]) for r in got) == _expected(rows)
    assert sum(r["verified"] for r in got) == sum("\n" not in (r[2] or "") for r in rows)


def test_folded_root_is_that_of_the_changed_table(spark):
    rows = [(k, "s" if k % 2 else None, f"text {k}") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") == 13, "new").otherwise(F.col("text"))
    out = {r["doc_id"]: r for r in manifest.manifest(docs, COLUMNS, "source", "doc_id", ["doc_id", "source", changed]).collect()}
    assert out[13]["folded_root"] == _expected([(k, s, "new" if k == 13 else t) for k, s, t in rows])[0][3]
    assert [k for k, r in out.items() if not r["verified"]] == [13]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.manifest(docs, COLUMNS, "source", "doc_id").collect() == []
