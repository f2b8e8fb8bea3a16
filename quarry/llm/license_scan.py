"""Finding license notices in texts.

A text is cut into overlapping windows of a few five-word shingles, and the
MinHash bands of each window are looked up among those of the notices' windows.
A notice retrieved this way counts as found when the document really holds
enough of its shingles.

The windows make retrieval sure.  A notice of m shingles that keeps three
quarters of them after single-word edits, each of which breaks at least four
neighbours, keeps at least four in a row if m >= 5.  These are a window of the
text and one of the notice at once, so every band agrees.  Shorter notices are
looked up by windows of one shingle, and notices of fewer than five words by
their whole word sequence.

Everything happens within a document's row, so nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

#: Words that license holders put into their files, by the name of the notice.
NOTICES = {
    "MIT mention": "Released under the MIT License",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0 mention": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of "
                         "the License at",
    "GPL mention": "licensed under the GNU General Public License, version 3",
    "GPL header": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation",
    "BSD conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT distribution": "Distributed under the MIT License",
    "MIT terms": "This project is licensed under the terms of the MIT license",
    "LGPL header": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "LGPL mention": "licensed under the GNU Lesser General Public License",
    "AGPL header": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "AGPL mention": "licensed under the GNU Affero General Public License",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "zlib grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely",
    "BSL-1.0 mention": "Distributed under the Boost Software License, Version 1.0",
    "BSD mention": "governed by a BSD-style license that can be found in the LICENSE file",
    "EPL-2.0 header": "This program and the accompanying materials are made available under the terms of the Eclipse "
                      "Public License 2.0",
    "CC0 dedication": "has waived all copyright and related or neighboring rights",
    "All rights reserved": "All rights reserved",
    "CC BY 4.0 mention": "Licensed under CC BY 4.0",
    "CC BY-SA 4.0 mention": "Licensed under CC BY-SA 4.0",
    "CC BY-NC 4.0 mention": "Licensed under CC BY-NC 4.0",
}

SHINGLE_WORDS = 5
#: Shingles in a window of a notice with at least WIDE_FROM shingles; others have windows of one.
WIDTH, WIDE_FROM = 4, 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _word_hashes(text: str | Column) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(words: Column, size: int) -> Column:
    """Hashes of all windows of `size` words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)]))


def shingles(text: str | Column) -> Column:
    """Hashes of the five-word shingles of a text in order, repeats included.

    Words are runs of letters and digits in lower case, so line breaks,
    punctuation and comment signs within a notice do not matter.  Null and
    texts of fewer than five words have none.
    """
    return _let(_word_hashes(text), lambda words: _joined(words, SHINGLE_WORDS))


def window_band(hashes: Column, width: int, band: int) -> Column:
    """The MinHash value of the window of `width` shingles that starts at each
    shingle.  Every band orders the hashes in its own way."""
    def least(ranks: Column) -> Column:
        return F.transform(ranks, lambda r, i: F.least(r, *[F.get(ranks, i + k) for k in range(1, width)]))

    if width == 1:
        return hashes
    return _let(F.transform(hashes, lambda h: h.bitwiseXOR(F.xxhash64(F.lit(band)))) if band else hashes, least)


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, containment: float = 0.75,
                 bands: int = 2) -> DataFrame:
    """(doc_id, notice, n_found, n_shingles, containment): one row per row of
    `docs` and notice that its text holds.

    `n_shingles` counts the distinct shingles of the notice, `n_found` those of
    them in the whole text; their ratio is at least `containment`.  A notice of
    fewer than five words is a single shingle.  Null and empty texts hold no
    notice, and repeated rows are reported each.  `notices` becomes part of the
    query plan: meant for up to some hundred notices.  Other columns of `docs`
    are ignored.
    """
    spark = docs.sparkSession
    widths = [(WIDTH, band) for band in range(bands)] + [(1, 0)]
    own = F.array(*[F.when((F.size("shingles") >= WIDE_FROM) == (width > 1), window_band(F.col("shingles"), width, band))
                    .otherwise(F.array().cast("array<long>")) for width, band in widths])
    known = [r.asDict() for r in
             spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(dict(notices))), "map<string, string>")))
             .select(F.col("key").alias("notice"), _word_hashes("value").alias("words"))
             .select("notice", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("size"),
                     F.array(*[F.array_distinct(_joined(F.col("words"), k)) for k in range(1, SHINGLE_WORDS + 1)]).alias("joined"))
             .where("size > 0").select("notice", "size", F.get("joined", F.col("size") - 1).alias("shingles"))
             .withColumn("bands", own).collect()]
    table = F.from_json(F.lit(json.dumps([r | {"bands": sum(r["bands"], [])} for r in known])),
                        "array<struct<notice: string, shingles: array<long>, bands: array<long>>>")

    def short(words: Column) -> Column:
        """The notices of fewer than five words among all windows of their size."""
        found = [F.array().cast("array<long>")]
        for size in sorted({r["size"] for r in known} - {SHINGLE_WORDS}):
            values = sorted({v for r in known if r["size"] == size for v in r["shingles"]})
            found.append(F.filter(_joined(words, size), lambda v: v.isin(values)))
        return F.array_distinct(F.concat(*found))

    def retrieved(hashes: Column) -> Column:
        found = []
        for k, (width, band) in enumerate(widths):
            values = sorted({v for r in known if r["size"] == SHINGLE_WORDS for v in r["bands"][k]})
            found.append(F.filter(window_band(hashes, width, band), lambda v: v.isin(values)))
        return F.array_distinct(F.concat(*found))

    def verified(row: Column) -> Column:
        candidates = F.filter(table, lambda t: F.arrays_overlap(t["bands"], row["bands"]))
        return F.transform(candidates, lambda t: F.struct(
            t["notice"].alias("notice"),
            F.size(F.array_intersect(t["shingles"], row["hashes"])).cast("long").alias("n_found"),
            F.size(t["shingles"]).cast("long").alias("n_shingles")))

    both = _let(_word_hashes("text"), lambda w: F.struct(_joined(w, SHINGLE_WORDS).alias("hashes"), short(w).alias("short")))
    found = _let(both, lambda b: _let(
        F.struct(F.concat(b["hashes"], b["short"]).alias("hashes"), F.concat(retrieved(b["hashes"]), b["short"]).alias("bands")),
        lambda row: F.when(F.size(row["bands"]) > 0, verified(row))))
    return (docs.select("doc_id", F.inline(found)).withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= containment))


def document_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(read_table(spark, tables_dir, "documents"))
