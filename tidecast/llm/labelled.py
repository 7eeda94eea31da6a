"""Bounded, repeatable samples of labelled documents, for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_holdout(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the part of the labels that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents as (text, n_chars, label), chosen by a hash of their ids.

    Labels that are null, or whose id is null or in the holdout, are never used. The sample
    is the same in every run and has a fixed bound, so it can be joined by broadcast: the
    texts are filtered where they are scanned. ``n_chars`` is null if ``docs`` lacks it.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_holdout(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    )
    n_chars = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    texts = docs.select(F.col("doc_id").alias("labelled_id"), F.coalesce("text", F.lit("")).alias("text"), n_chars.alias("n_chars"))
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "n_chars", "label")
