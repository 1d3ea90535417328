"""Language of documents by a string kernel.

Two texts are alike by the byte sequences of length one to three that both hold.
A few sampled texts of each language are the landmarks; every text is described by its
likeness to them (the Nyström approximation), and ridge regression learns one
score per language from that description. As the kernel counts common sequences, the
scores of a batch are one product of its table of present sequences with a fixed matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.tables import load, share, texts
from dispensary.llm.training import bounded_sample, held_out, texts_to_learn
from dispensary.llm.words import slices, text_bytes

#: Documents of each language to learn from at most, and how many of them are landmarks.
LEARNED, LANDMARKS = 400, 60
LENGTHS = 3
ROWS = 1024
RIDGE = 1e-3
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class Model:
    languages: list[str]
    #: The byte sequences that the landmarks hold, as integers; one array per length.
    held: list[np.ndarray]
    #: A row for each sequence, a column for each language.
    weights: np.ndarray


def numbered(held: list[np.ndarray]) -> list[np.ndarray]:
    """For every possible sequence of each length its number among those held, from 1 on, or 0."""
    tables, size = [], 0
    for n, codes in enumerate(held, start=1):
        tables.append(np.zeros(256**n, np.int32))
        tables[-1][codes] = size + 1 + np.arange(len(codes))
        size += len(codes)
    return tables


def sequences(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the byte sequences as integers, and the text of each. None spans two texts."""
    code = np.zeros(len(data), np.int32)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for n in range(1, LENGTHS + 1):
        code = code[: len(data) - n + 1] * 256 + data[n - 1 :]
        whole = text[: len(code)] == text[n - 1 :]
        yield n, code if n == 1 else code[whole], text if n == 1 else text[: len(code)][whole]


def present(data: np.ndarray, offsets: np.ndarray, numbers: list[np.ndarray], size: int) -> np.ndarray:
    """For each text, which numbered sequences it holds, scaled to length 1."""
    table = np.zeros((len(offsets) - 1, size + 1), np.float32)
    for n, code, text in sequences(data, offsets):
        table[text, numbers[n - 1][code]] = 1
    table = table[:, 1:]
    return table / np.sqrt(np.maximum(table.sum(axis=1, keepdims=True), 1))


def fit(column: pa.Array, languages: list[str]) -> Model:
    """Learn from texts and their languages; the first texts of each language are its landmarks."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], int)
    chosen = np.sort(np.concatenate([np.flatnonzero(label == k)[:LANDMARKS] for k in range(len(names))] or [[]])).astype(int)
    held = [np.unique(code) for _, code, _ in sequences(*text_bytes(column.take(pa.array(chosen, pa.int64()))))]
    numbers, size = numbered(held), sum(map(len, held))
    if not size:
        return Model([], [], np.zeros((0, 0), np.float32))
    data, offsets = text_bytes(column)
    table = np.concatenate(
        [present(data[offsets[a] : offsets[min(a + ROWS, len(label))]], offsets[a : a + ROWS + 1] - offsets[a], numbers, size) for a in range(0, len(label), ROWS)]
    )
    marks = table[chosen]
    roots, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    sound = roots > 1e-6 * roots.max()
    whiten = vectors[:, sound] / np.sqrt(roots[sound])
    described = table @ marks.T @ whiten
    wanted = np.eye(len(names))[label]
    solved = np.linalg.solve(described.T @ described + RIDGE * len(label) * np.eye(described.shape[1]), described.T @ wanted)
    return Model(names, held, (marks.T @ whiten @ solved).astype(np.float32))


def learn(docs: DataFrame, language: str = "lang") -> Model:
    """Fit a model on a bounded sample of the documents with a language outside the held-out quarter."""
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(language).cast("string").alias("known"))
    chosen = bounded_sample(known.where(~held_out() & F.col("known").isNotNull()), "known", LEARNED)
    sample = texts_to_learn(texts(docs), chosen, "known").orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "known").toArrow()
    text = pa.concat_arrays([pa.array([], pa.string()), *(x.cast(pa.string()) for x in sample.column("text").chunks)])
    return fit(text, sample.column("known").to_pylist())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (0 to 1) of whole texts, one row per input row.

    The language is ``und`` with score 0 for null texts, texts without a letter, and where nothing was learned.
    """
    shared = share(docs.sparkSession, model)  # bounded by the number of byte sequences

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        numbers = numbered(model.held)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches):
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
                if model.languages:
                    scores = present(*text_bytes(part.column("text")), numbers, len(model.weights)) @ model.weights
                    lettered = np.array([bool(text and LETTER.search(text)) for text in part.column("text").to_pylist()])
                    best[lettered] = scores.argmax(axis=1)[lettered]
                    score[lettered] = np.clip(scores.max(axis=1), 0, 1)[lettered]
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    return texts(docs).mapInArrow(score, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, and whether each lies in the quarter that was not learned from."""
    docs = load(spark, folder, "documents")
    return identify(docs, learn(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
