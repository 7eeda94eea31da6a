"""Near copies by SimHash: 64-bit fingerprints, links within a few bits, and connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.tables import saved
from tidecast.session import make_importable

HASH_SEED = 42
# Shingles whose bits are counted at a time: 64 bytes each.
COUNTED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text, as a signed 64-bit number; zero if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set if it is set in
    over half the hashes of the word shingles. A text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends[shingle - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprints of a text column, counted in NumPy per Arrow batch."""

    @F.pandas_udf("bigint")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def ball_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) joining all distinct fingerprints that differ in ``max_bits`` or fewer bits.

    Every fingerprint goes to all values within half that distance, and two that are close
    meet at a value between them. At most one ball of fingerprints (65 for two bits) can
    meet at a value, and all of them are close to each other, so linking neighbours in
    order loses nothing.
    """
    if max_bits % 2 or not 0 < max_bits <= 4:
        raise ValueError("max_bits must be 2 or 4: each side covers half the distance")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in flips))
    met = fingerprints.select("fp", F.explode(masks).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"))
    before = F.lag("fp").over(Window.partitionBy("value").orderBy("fp"))
    pairs = met.select(before.alias("a"), F.col("fp").alias("b")).where("a is not null").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, root).

    Alternates two rewrites (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014): every node hands its larger, then its smaller neighbours to the least
    of them, until only stars are left. Each step's tables are written, so joins read plain
    scans and a node with very many neighbours is split between tasks.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links")
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = saved(larger, "links")  # every edge now leads from a node to a smaller one
        least = saved(edges.groupBy("u").agg(F.min("v").alias("m")), "least")
        smaller = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link up: (doc_id, fingerprint, component_id).

    One row per row of ``docs``, which needs ``doc_id`` and ``text``; ``component_id`` is the
    smallest id of the group. Null and empty texts share fingerprint zero, which links like any
    other. Rows that repeat an id are grouped by their own texts; a null id stays null and
    never names a group unless the group has no other. An empty table gives an empty result.
    """
    make_importable(docs.sparkSession)
    marked = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    classes = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint_classes")
    roots = saved(connected(ball_links(classes, max_bits)), "roots")
    rooted = classes.join(roots, classes.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    rooted = saved(rooted, "rooted")
    names = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = saved(rooted.join(names, "root").select("fp", "component_id"), "named")
    return marked.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows that share an id count as one document here: they stay if any of them names its
    group. Rows with a null id stay.
    """
    groups = near_copy_groups(docs, shingle, max_bits)
    gone = groups.groupBy(F.col("doc_id").alias("gone_id")).agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where("not stays")
    gone = saved(gone.select("gone_id"), "near_copies")
    return docs.join(gone, docs.doc_id == gone.gone_id, "left_anti")
