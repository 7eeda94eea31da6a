"""Licence notices in documents: Dice coefficient over word bigrams, with size bounds on the templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Common notices by SPDX identifier, as they are written at the head or foot of a work.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
)

NO_WORD = r"[^\p{L}\p{N}]+"


def bigrams(text: Column) -> Column:
    """The pairs of neighbouring words in order, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower(text), NO_WORD), lambda w: w != "")
    paired = lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
    return F.get(F.transform(F.array(words), paired), F.lit(0))  # the words are split once


def signal_words(notices: tuple[tuple[str, str], ...], threshold: float) -> list[str]:
    """Words of which every passage that matches a notice holds at least one.

    A passage with the threshold's coefficient shares at least t / (2 - t) of a notice's
    bigrams. So of each notice, words are taken, long ones first, until the bigrams without
    any of them are fewer than that.
    """
    signals: set[str] = set()
    for _, notice in notices:
        words = [w for w in re.split(r"[\W_]+", notice.lower()) if w]
        needed = math.ceil((len(words) - 1) * threshold / (2 - threshold) - 1e-9)
        for word in sorted(set(words), key=lambda w: (w not in signals, -len(w), words.index(w))):
            if sum(not signals & {a, b} for a, b in zip(words, words[1:])) < needed:
                break
            signals.add(word)
    return sorted(signals)


def templates(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """The bigrams of every notice, with how often each occurs: (number, licence, own, pair, times)."""
    listed = F.array(*(F.struct(F.lit(i).alias("number"), F.lit(licence).alias("licence"), F.lit(notice).alias("notice")) for i, (licence, notice) in enumerate(notices)))
    known = spark.range(1).select(F.inline(listed)).withColumn("pairs", bigrams(F.col("notice")))
    pairs = known.select("number", "licence", F.size("pairs").alias("own"), F.explode("pairs").alias("pair"))
    return pairs.groupBy("number", "licence", "own", "pair").agg(F.count("*").cast("int").alias("times"))


def best_of_overlapping(found: DataFrame, keys: list[str]) -> DataFrame:
    """Of every group of passages (``start`` to ``end``) that overlap in a row, the one most like its notice, then the longest."""
    earlier = Window.partitionBy(*keys).orderBy("start", "end", "number").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") >= F.max("end").over(earlier), F.lit(True)).cast("int")
    grouped = found.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(Window.partitionBy(*keys).orderBy("start", "end", "number")))
    best = F.max(F.struct("similarity", "own", (-F.col("start")).alias("first"), (-F.col("number")).alias("listed"), "licence", "number", "start", "end")).alias("best")
    return grouped.groupBy(*keys, "passage").agg(best).select(*(k for k in keys if k != "number"), *(f"best.{c}" for c in ("similarity", "own", "licence", "number", "start", "end")))


def licence_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Find licence notices anywhere in every document: (doc_id, licence, similarity, passages).

    Every stretch of words as long as a notice is compared with it, if it begins with one of its
    bigrams and holds enough of them to reach the threshold. Of notices found in the same
    place, as sibling licences are, only the most similar counts. One row per document and
    licence, with the best similarity and the number of passages. Null and empty texts have
    none; rows that repeat a ``doc_id`` count together, equal ones once. An empty table gives
    an empty result, and other columns are not read.
    """
    likely = docs.where(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(signal_words(notices, threshold))})(?![\p{{L}}\p{{N}}])")).select("doc_id", F.xxhash64("text").alias("copy"), bigrams(F.col("text")).alias("pairs"))
    placed = likely.select("doc_id", "copy", F.size("pairs").alias("total"), F.posexplode("pairs").alias("start", "pair"))
    # The notices are few and fixed, so they are broadcast.
    hits = placed.join(F.broadcast(templates(docs.sparkSession, notices)), "pair").distinct()
    longest = max(len(notice.split()) for _, notice in notices) * 2
    ahead = Window.partitionBy("doc_id", "copy", "number").orderBy("start").rangeBetween(0, longest)
    own, start = F.col("own"), F.col("start")
    near = F.filter(F.collect_list(F.struct("start", "pair", "times")).over(ahead), lambda hit: hit["start"] < start + own)
    seen = hits.withColumn("size", F.least(own, F.col("total") - start)).withColumn("near", near)
    enough = seen.where(2 * F.size("near") >= threshold * (own + F.col("size")))
    kinds = F.array_distinct(F.transform("near", lambda hit: F.struct(hit["pair"].alias("pair"), hit["times"].alias("times"))))
    shared = F.aggregate(kinds, F.lit(0), lambda sum_, kind: sum_ + F.least(kind["times"], F.size(F.filter("near", lambda hit: hit["pair"] == kind["pair"]))))
    scored = enough.select("doc_id", "copy", "number", "licence", "own", "start", (start + F.col("size")).alias("end"), (2 * shared / (own + F.col("size"))).alias("similarity"))
    placed_best = best_of_overlapping(scored.where(F.col("similarity") >= threshold), ["doc_id", "copy", "number"])
    found = best_of_overlapping(placed_best, ["doc_id", "copy"])
    return found.groupBy("doc_id", "licence").agg(F.max("similarity").alias("similarity"), F.count("*").alias("passages"))
