"""Token counts: an exact histogram of encoded lengths, and suffix sums that answer for any context limit."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.tables import saved
from tidecast.session import make_importable

# How the public byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longest stretch encoded at once; longer texts are cut at a space before a letter, where the pattern splits anyway.
STRETCH = 100_000
BLOCK = 1024


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encoder(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def stretches(text: str) -> Iterator[str]:
    """Pieces of a very long text that encode as the whole does."""
    begin = 0
    while len(text) - begin > STRETCH:
        at = begin + STRETCH
        while at < len(text) and not (text[at] == " " and text[at - 1].isalnum() and text[at + 1:at + 2].isalpha()):
            at += 1
        yield text[begin:at]
        begin = at
    yield text[begin:]


def token_count(text: Column, ranks: bytes) -> Column:
    """Tokens of a text column; null and empty texts have none."""

    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(ranks).encode_ordinary
        for texts in batches:
            yield pd.Series([sum(len(encode(s)) for s in stretches(t)) if t else 0 for t in texts], dtype="int64")

    return counted(text)


def length_histogram(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Documents per encoded length, with the sums that answer for a context limit of that length.

    Columns: ``length``, ``docs``, ``docs_longer``, ``tokens_longer`` (suffix sums over greater
    lengths), ``share_within`` (documents that fit) and ``tokens_within`` (all tokens if longer
    documents are cut to ``length``). Every row of ``docs`` counts, repeated ones too; null
    texts have length 0. An empty table gives an empty result.
    """
    make_importable(docs.sparkSession)
    counts = docs.select(token_count(F.col("text"), ranks).alias("length")).groupBy("length").agg(F.count("*").alias("docs"))
    return with_suffix_sums(saved(counts, "token_lengths"))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Suffix sums over (length, docs): within blocks of lengths, plus the sums of all later blocks."""
    blocked = counts.withColumn("block", F.floor(F.col("length") / BLOCK))
    blocks = blocked.groupBy("block").agg(F.sum("docs").alias("d"), F.sum(F.col("docs") * F.col("length")).alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0)
    blocks = blocks.select(
        "block", F.coalesce(F.sum("d").over(later), zero).alias("d_later"), F.coalesce(F.sum("t").over(later), zero).alias("t_later"),
        F.sum("d").over(every).alias("d_all"), F.sum("t").over(every).alias("t_all"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.coalesce(F.sum("docs").over(longer), zero) + F.col("d_later")
    tokens_longer = F.coalesce(F.sum(F.col("docs") * F.col("length")).over(longer), zero) + F.col("t_later")
    return blocked.join(blocks, "block").select("length", "docs", docs_longer.alias("docs_longer"), tokens_longer.alias("tokens_longer"), "d_all", "t_all").select(
        "length", "docs", "docs_longer", "tokens_longer", ((F.col("d_all") - F.col("docs_longer")) / F.col("d_all")).alias("share_within"),
        (F.col("t_all") - F.col("tokens_longer") + F.col("docs_longer") * F.col("length")).alias("tokens_within"),
    )


def at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents that fit, and all tokens once longer ones are cut."""
    fits = F.col("length") <= limit
    return histogram.agg(F.sum(F.when(fits, F.col("docs")).otherwise(0)).alias("docs_within"), F.sum(F.least("length", F.lit(limit)) * F.col("docs")).alias("tokens_within"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The least length that at least ``share`` of all documents do not exceed."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("length").alias("length"))
