"""The corpus pipeline: from raw documents to encoded training text, in stages that each write their result.

Run it with ``run(spark, folder)``, where the folder holds the tables ``documents``, ``labels`` and
``benchmark``, and TOKENIZER_DIR names the folder of the vocabulary files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import decontamination, exact_copies, near_copies, piece_sampling, toxicity
from tidecast.llm.jobs import tokenizer_file
from tidecast.llm.tables import saved
from tidecast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon scores at one half or more."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), lexicon) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over three-word shingles link within two bits."""
    return near_copies.without_near_copies(docs, shingle=3, max_bits=2)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents as sampled SentencePiece segmentations."""
    return piece_sampling.encode_documents(docs, piece_sampling.read_model(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
