"""Prepare the documents of a folder for training a language model.

Each stage works on what the one before it kept and is written to the shared
checkpoint folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dispensary.functions.ids import checkpoint_dir
from dispensary.llm import bpe, decontamination, secrets, shingles, toxicity
from dispensary.llm.tables import load


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, load(spark, folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group connected by common five-word shingles."""
    return shingles.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    return decontamination.remove_phrases(docs, load(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens."""
    return secrets.redact_secrets(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, with the text that the ids decode to."""
    return bpe.encode_documents(docs, bpe.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's rows."""
    docs = load(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(docs)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
