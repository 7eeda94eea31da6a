"""Jobs over a folder of tables: each applies one operator to a whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import decontamination, exact_copies, licences, near_copies, piece_sampling, quality, surrogates, token_lengths, toxicity, url_filter
from tidecast.llm.labelled import in_holdout
from tidecast.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def surrogates_job(spark: SparkSession, base_dir: str, key: str = "tidecast") -> DataFrame:
    """Every document with its personal data replaced. Give a secret ``key`` for texts that leave the house."""
    return surrogates.with_surrogates(read_table(spark, base_dir, "documents"), key)


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the holdout."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = quality.train(docs, labels)
    scored = docs.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), F.col("n_chars"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learnt from the labels outside the holdout."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels)
    scored = docs.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies.near_copy_groups(read_table(spark, base_dir, "documents"))


def licences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.licence_notices(read_table(spark, base_dir, "documents"))


def exact_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of equal texts stays, with a digest of every text to compare with other corpora."""
    digest = {"text_sha256": F.sha2(exact_copies.folded(F.col("text")), 256)}
    return exact_copies.copy_groups(read_table(spark, base_dir, "documents"), digest)


def pieces_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled segmentation of every document."""
    model = piece_sampling.read_model(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return piece_sampling.encode_documents(read_table(spark, base_dir, "documents"), model)


def token_lengths_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The histogram of encoded lengths of all documents."""
    ranks = token_lengths.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return token_lengths.length_histogram(read_table(spark, base_dir, "documents"), ranks)


def decontamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items and the documents that contain them."""
    return decontamination.contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by its address. ``rule`` names the rule for known addresses that decided, if any did."""
    judged = url_filter.judged(read_table(spark, base_dir, "pages"), url_filter.rule_table(spark, url_filter.KNOWN_SITES, url_filter.UNWANTED_HOSTS))
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 2, F.col("rule")).alias("rule"), "verdict")
