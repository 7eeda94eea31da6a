"""Exact copies by progressive refinement: length, then a hash of the start, then a hash of the whole text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tables import saved

PREFIX_CHARS = 128
# Bits that mark the (length, prefix hash) groups with several members: 8 MB in all, whatever the corpus.
GROUP_BITS = 1 << 26


def folded(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, all else as it is, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def copy_keys(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as (row, copy_key): a struct of its columns, and a key that only equal texts share.

    The key holds length, prefix hash and full hash. The first pass counts the groups of
    equal length, refined by prefix hash. The second hashes the whole text only where its
    group had other members; elsewhere ``full_hash`` is empty. The surviving groups are
    passed on as a bitmap of fixed size, so no text is shuffled. A bit that two groups share
    costs a needless hash and changes no result.
    """
    text = F.col("text")
    length, prefix_hash = F.coalesce(F.octet_length(text), F.lit(0)), F.xxhash64(folded(F.substring(text, 1, PREFIX_CHARS)))
    shaped = docs.select(F.struct("*").alias("row"), length.alias("length"), prefix_hash.alias("prefix_hash"))
    bit = F.pmod(F.xxhash64("length", "prefix_hash"), F.lit(GROUP_BITS)).alias("bit")
    shared = shaped.groupBy("length", "prefix_hash").agg(F.count("*").alias("n")).where("n > 1").select(bit)
    marks = shared.groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("marks"))
    marks = saved(marks, "copy_marks")
    marked = shaped.select("*", bit).join(F.broadcast(marks), F.expr("bitmap_bucket_number(bit) = bucket"), "left")
    byte = "cast(conv(hex(substring(marks, cast(bitmap_bit_position(bit) div 8 as int) + 1, 1)), 16, 10) as int)"
    survives = F.expr(f"coalesce(getbit({byte}, cast(bitmap_bit_position(bit) % 8 as int)) = 1, false)")
    full_hash = F.when(survives, F.sha2(folded(F.col("row.text")), 256)).otherwise("")
    return marked.select("row", F.struct("length", "prefix_hash", full_hash.alias("full_hash")).alias("copy_key"))


def _rank(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("bigint"), F.lit(-(1 << 63)))


def copy_groups(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Say for every row of ``docs`` which row of equal text stays: (doc_id, keep_id, group_size, kept).

    The largest ``doc_id`` stays; of rows that repeat it with the same text, one. Null texts
    count as empty, and a null id ranks below all others. ``carry`` adds columns computed
    from ``doc_id`` and ``text``; other columns are not read. An empty table gives an empty
    result.
    """
    carry = carry or {}
    own = docs.select("doc_id", "text", *(c.alias(name) for name, c in carry.items()))
    rows = copy_keys(own).select("row.doc_id", *(f"row.{name}" for name in carry), "copy_key.*", F.monotonically_increasing_id().alias("place"))
    rows = saved(rows, "copy_keys")
    keys = ["length", "prefix_hash", "full_hash"]
    groups = rows.where("full_hash <> ''").groupBy(*keys).agg(
        F.max("doc_id").alias("last_id"), F.max_by("place", _rank(F.col("doc_id"))).alias("last_place"), F.count("*").alias("n"),
    )
    groups = saved(groups.where("n > 1"), "copy_groups")
    alone = F.col("n").isNull()
    return rows.join(groups, keys, "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("last_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"), (alone | (F.col("place") == F.col("last_place"))).alias("kept"), *carry,
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, the one with the largest ``doc_id``, with all its columns.

    Rows that no other row can equal pass through untouched; the rest are reduced within each
    task before they are shuffled, so a huge group of copies costs one row per task.
    """
    keyed = copy_keys(docs)
    alone = keyed.where("copy_key.full_hash = ''").select("row.*")
    last = keyed.where("copy_key.full_hash <> ''").groupBy("copy_key").agg(F.max_by("row", _rank(F.col("row.doc_id"))).alias("row"))
    return alone.unionByName(last.select("row.*"))
