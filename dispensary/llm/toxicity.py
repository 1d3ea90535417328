"""Toxicity of documents, learned from positive and unlabelled texts.

Confirmed toxic documents are the positives; all other text is unlabelled and
holds some toxic documents too. A linear classifier minimises the non-negative
estimate of the classification risk: the loss of the unlabelled texts taken as clean,
less what the toxic ones among them contribute by their known share, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.tables import load, share, texts
from dispensary.llm.training import bounded_sample, held_out, texts_to_learn
from dispensary.llm.words import ALPHANUMERIC, BYTE_STEP, Words, powers, slices, text_bytes

#: Documents to learn from at most: confirmed toxic ones, and unlabelled ones.
POSITIVES, UNLABELLED = 1500, 4500
BUCKETS = 1 << 18
#: Besides whole words, their beginnings of so many bytes are features.
BEGINNING = 5
#: A feature counts if its shares of toxic and unlabelled documents lie so many standard errors apart.
LEAST_Z = 5.0
ROUNDS, RATE, SHRINK = 400, 0.5, 1e-6
THRESHOLD = 0.3


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features] * values)])
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[first[1:]] - sums[first[:-1]], -50, 50)))


def features_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of the texts, their values, and where those of each text begin.

    Every text counts each of its words, and its values have a sum of squares near 1.
    """
    letters = powers(BYTE_STEP)
    words = Words(*text_bytes(column), ALPHANUMERIC, lower=True)
    begun = Words.__new__(Words)
    vars(begun).update(vars(words) | {"ends": np.minimum(words.ends, words.starts + BEGINNING)})
    both = np.stack([words.hashes(letters), begun.hashes(letters) + np.uint64(1)], axis=1)
    counts = 2 * words.counts()
    return (both.ravel() % np.uint64(BUCKETS)).astype(np.int32), np.repeat(1 / np.sqrt(np.maximum(counts, 1)), counts), 2 * words.first


def in_parts(column: pa.Array, size: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, bucket and value of all features, for a few texts at a time."""
    for at in range(0, len(column), size):
        features, values, first = features_of(column.slice(at, size))
        yield at + np.repeat(np.arange(len(first) - 1), np.diff(first)), features, values


def fit(positive: pa.Array, unlabelled: pa.Array, share: float) -> Model:
    """Minimise the non-negative risk by gradient steps with per-weight rates.

    ``share`` is the share of toxic documents in unlabelled text. Without positives every text scores 0.
    """
    model = Model(np.zeros(BUCKETS), -50.0)
    if not len(positive) or not len(unlabelled):
        return model
    n, m = len(positive), len(unlabelled)
    # How many documents of either kind hold each feature, and which features tell the kinds apart.
    held = [np.zeros(BUCKETS), np.zeros(BUCKETS)]
    for kind, column in enumerate((positive, unlabelled)):
        for row, features, _ in in_parts(column):
            held[kind] += np.bincount(np.unique(row * BUCKETS + features) % BUCKETS, minlength=BUCKETS)
    pooled = (held[0] + held[1] + 1) / (n + m + 2)
    distance = np.abs(held[0] / n - held[1] / m) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    telling, parts = distance >= LEAST_Z, []
    for first, column in ((0, positive), (n, unlabelled)):
        for row, features, values in in_parts(column):
            kept = telling[features]
            parts.append((first + row[kept], features[kept], values[kept]))
    row, features, values = (np.concatenate(x) for x in zip(*parts))
    is_positive = np.arange(n + m) < n
    model.bias = float(np.log(share / (1 - share)))
    seen, seen_bias = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(ROUNDS):
        z = model.bias + np.bincount(row, model.weights[features] * values, n + m)
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[n:].mean() - share * as_clean[:n].mean()
        # Derivatives by z: p - 1 where a text counts as toxic, p where it counts as clean.
        if clean_risk >= 0:
            slope = np.where(is_positive, share * (p - 1) / n - share * p / n, p / m)
        else:
            slope = np.where(is_positive, share * p / n, -p / m)
        step = np.bincount(features, slope[row] * values, BUCKETS) + SHRINK * model.weights
        seen += step**2
        seen_bias += slope.sum() ** 2
        model.weights -= RATE * step / np.sqrt(seen)
        model.bias -= RATE * 0.1 * slope.sum() / np.sqrt(seen_bias)
    return model


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on a bounded sample of the documents outside the held-out quarter.

    The share of toxic documents is taken over all labels outside it.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") == 1).alias("toxic")
    )
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    positive = bounded_sample(known.where("toxic").distinct(), "toxic", POSITIVES)
    rest = texts(docs).where(~held_out()).select("doc_id", F.lit(False).alias("toxic"))
    chosen = positive.unionByName(bounded_sample(rest, "toxic", UNLABELLED))
    sample = texts_to_learn(texts(docs), chosen, "toxic").select("toxic", "text").toArrow().combine_chunks()
    text, toxic = sample.column("text").combine_chunks(), sample.column("toxic").combine_chunks()
    if isinstance(text, pa.ChunkedArray):
        text, toxic = (pa.concat_arrays(x.chunks) if x.num_chunks else pa.array([], x.type) for x in (text, toxic))
    return fit(text.filter(toxic), text.filter(pa.compute.invert(toxic)), min(max(share or 0.0, 0.001), 0.5))


def score_texts(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in slices(batches):
        yield batch, model.scores(*features_of(batch.column(batch.schema.get_field_index("text"))))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: likelier toxic) of whole texts, one row per input row.

    Null and empty texts get the score of a text without features.
    """
    shared = share(docs.sparkSession, model)  # a fixed number of weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_texts(batches, shared()):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return texts(docs).mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns.

    Null and empty texts score as a text without features does; a model that learned nothing keeps every document.
    """
    shared = share(docs.sparkSession, model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_texts(batches, shared()):
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, and whether each lies in the quarter that was not learned from."""
    docs = load(spark, folder, "documents")
    return score_documents(docs, learn(docs, load(spark, folder, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
