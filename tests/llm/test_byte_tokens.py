"""Byte-level BPE against tiktoken, on texts made up for these tests."""

import base64
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import byte_tokens

TEXTS = [None, "", " ", "\n\n  x", "It's we'll they'RE 'twas", "größe  \t naïve 漢字かな 12345 ½ ٣", "x" * 5000, " " * 700 + "a",
         "end of line  \n\n   next" * 40, "?!?!… —— ''' 's" * 60, "a'r" * 300, "emoji 👩‍👩‍👧 é  　 done", "<|endoftext|>",
         "wordswithoutspaces" * 90, "\x1c\x1f a\x1e\x85b \x0b\x1cc\u2028 \u200b d",
         "aababcabcdabcdeabcdef" * 30 + "漢字仮名交じり文" * 30, "lorem ipsum dolor sit amet, " * 80]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_tokens.WORDS_NUMBERS_SIGNS, mergeable_ranks=table, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept out") for i, t in enumerate(TEXTS)] + [(6, TEXTS[6], "again"), (None, TEXTS[8], None), (None, "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.mark.parametrize("size, overlap", [(1 << 16, 256), (100, 16), (37, 3)])
def test_ids_equal_the_library(docs, ranks, library, size, overlap):
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["ids"])
                 for r in byte_tokens.encode_documents(docs, ranks, size=size, overlap=overlap).collect())
    want = sorted((r["doc_id"] is None, r["doc_id"] or 0, library.encode_ordinary(r["text"] or "")) for r in docs.collect())
    assert got == want


def test_decoding_gives_the_bytes_back(docs, ranks):
    coded = byte_tokens.encode_documents(docs.where("doc_id is not null"), ranks, size=100)
    for r in coded.select("doc_id", byte_tokens.decoded("ids", ranks).alias("b"), "bytes").collect():
        assert bytes(r["b"]) == bytes(r["bytes"]) == (TEXTS[r["doc_id"]] or "").encode()


def test_null_ids_and_empty_tables(spark, docs, ranks):
    none = spark.range(1).select(byte_tokens.decoded(F.lit(None).cast("array<int>"), ranks).alias("b"))
    assert bytes(none.first()["b"]) == b""
    assert byte_tokens.encode_documents(docs.limit(0), ranks, size=100).collect() == []
