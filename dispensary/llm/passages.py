"""Long passages that several documents share, removed from all but the first.

The words of all documents form a de Bruijn graph whose edges are runs of 25 words.
Of the runs in every window of 50 words only the one with the smallest hash is
kept as an edge: equal windows keep equal edges, and the graph is about a thirteenth as large.

Where all occurrences of an edge go on to the same next edge over the same words, and
all of that one come from it, the two form one path without branches. A path stands
whole wherever any part of it stands, so the smallest document that holds one of its edges decides for
all its words. Only windows that reach over the end of a path are compared one by
one, by the places where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.llm.skew import spread_join
from dispensary.llm.tables import load, sharing_buckets, texts
from dispensary.llm.words import BLANK_SEPARATED, BYTE_STEP, WORD_STEP, Words, hash_spans, powers, slices, text_bytes, windows

WINDOW, EDGE = 50, 25
#: Links between edges are told apart by so many bits.
LINK_MASK = np.uint64((1 << 48) - 1)


class Graph:
    """Edges and windows of the texts of a batch. Places count the words of all texts."""

    def __init__(self, column: pa.Array):
        letters, runs = powers(BYTE_STEP), powers(WORD_STEP)
        words = Words(*text_bytes(column), BLANK_SEPARATED, lower=False)
        self.first, self.hashes, self.runs = words.first, words.hashes(letters), runs
        self.starts, self.text = windows(words.first, WINDOW)
        place = np.arange(max(0, len(self.hashes) - EDGE + 1))
        self.edges = hash_spans(self.hashes, place, place + EDGE, runs)
        width = WINDOW - EDGE + 1
        lowest = np.lib.stride_tricks.sliding_window_view(self.edges, width).argmin(axis=1) if len(self.starts) else place
        #: The place of the edge that each window keeps.
        self.kept = self.starts + lowest[self.starts]

    def occurrences(self) -> tuple[np.ndarray, ...]:
        """Place, text and hash of every kept edge, and its links to the edge before and after (0: none)."""
        place = np.unique(self.kept)
        text = np.searchsorted(self.first, place, "right") - 1
        together = np.flatnonzero(np.diff(text) == 0)
        link = np.zeros(len(place) + 1, np.uint64)
        link[together + 1] = hash_spans(self.hashes, place[together], place[together + 1] + EDGE, self.runs) & LINK_MASK | np.uint64(1)
        return place, text, self.edges[place], link[:-1], link[1:]


def occurrences(docs: DataFrame) -> DataFrame:
    """Every kept edge of every document with its links and its place."""

    def list_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            graph = Graph(batch.column("text"))
            place, text, edge, before, after = graph.occurrences()
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array((place - graph.first[text]).astype(np.int32)),
                    *(pa.array(x.astype(np.int64)) for x in (edge, before, after)),
                ],
                ["doc_id", "place", "edge", "before", "after"],
            )

    return docs.mapInArrow(list_edges, "doc_id long, place int, edge long, before long, after long")


def repeated_edges(found: DataFrame) -> DataFrame:
    """Edges that several documents hold: the smallest of these, and whether all occurrences have the same neighbours."""
    stats = found.groupBy("edge").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("doc_id", "before", "after") for f in (F.min, F.max)))
    one = lambda side: (F.col(f"min_{side}") == F.col(f"max_{side}")) & (F.col(f"min_{side}") != 0)
    return stats.where("min_doc_id < max_doc_id").select(
        "edge", F.col("min_doc_id").alias("owner"), one("before").alias("one_before"), one("after").alias("one_after")
    )


PLACES = "array<struct<place: int, owner: long, one_before: boolean, one_after: boolean>>"


def shared_spans(docs: DataFrame) -> DataFrame:
    """For documents (doc_id, text, places of repeated edges): spans to remove, and windows to compare.

    Rows have doc_id, start and end in words; ``window`` is the hash of a window that must be compared, else null.
    """

    def list_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            graph, size = Graph(batch.column("text")), len(batch)
            places = batch.column("places")
            text = np.repeat(np.arange(size), np.asarray(pa.compute.list_value_length(places)))
            flat = places.flatten()
            place, owner, one_before, one_after = (np.asarray(flat.field(n).to_numpy(zero_copy_only=False)) for n in range(4))
            place, unique = np.unique(place + graph.first[text], return_index=True)
            text, owner, one_before, one_after = (x[unique] for x in (text, owner, one_before, one_after))
            # Paths are runs of edges joined without a branch.
            joined = one_after[:-1].astype(bool) & one_before[1:].astype(bool) & (np.diff(text) == 0)
            path = np.concatenate([[0], np.cumsum(~joined)]) if len(place) else np.zeros(0, int)
            heads = np.flatnonzero(np.concatenate([[True], ~joined])) if len(place) else np.zeros(0, int)
            tails = np.append(heads[1:], len(place)) - 1 if len(place) else heads
            start, end = place[heads], place[tails] + EDGE
            doc = np.asarray(batch.column("doc_id"))
            settled = (end - start >= WINDOW) & (owner[heads] < doc[text[heads]])
            # Windows whose edge is repeated, but which reach beyond its path.
            number = np.searchsorted(place, graph.kept)
            held = number < len(place)
            held[held] = place[number[held]] == graph.kept[held]
            begin, number = graph.starts[held], number[held]
            beyond = (begin < start[path[number]]) | (begin + WINDOW > end[path[number]])
            begin = begin[beyond]
            window = hash_spans(graph.hashes, begin, begin + WINDOW, graph.runs).astype(np.int64)
            where = np.concatenate([text[heads[settled]], np.searchsorted(graph.first, begin, "right") - 1])
            columns = [
                pa.array(doc[where]),
                pa.array((np.concatenate([start[settled], begin]) - graph.first[where]).astype(np.int32)),
                pa.array((np.concatenate([end[settled], begin + WINDOW]) - graph.first[where]).astype(np.int32)),
                pa.concat_arrays([pa.nulls(int(settled.sum()), pa.int64()), pa.array(window)]),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "end", "window"])

    return docs.mapInArrow(list_spans, "doc_id long, start int, end int, window long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word in a run of 50 words that also stands in a document with a smaller doc_id.

    Words are runs without blanks. Returns doc_id, n_words, n_removed and ``kept`` (the other words, joined
    by one space), one row per input row. Null and empty texts have no words. Rows that repeat a
    doc_id must repeat its text; they are treated alike and do not count as each other's
    source. Rows without a doc_id are kept whole.
    """
    docs = texts(docs)
    found = occurrences(docs.where("doc_id is not null"))
    places = (
        found.select("doc_id", "place", "edge")
        .join(repeated_edges(found), "edge")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "owner", "one_before", "one_after")).cast(PLACES).alias("places"))
    )
    places = stable(places)
    spans = stable(shared_spans(sharing_buckets(docs, places).join(places, "doc_id")))
    compared = spans.where("window is not null")
    owners = compared.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("times"))
    owners = stable(owners.where("owner < last"))
    # A common passage has as many windows as documents that hold it.
    later = spread_join(compared, owners, "window", "times", by="doc_id").where("doc_id > owner").select("doc_id", "start", "end")
    removed = stable(
        later.unionByName(spans.where("window is null").select("doc_id", "start", "end"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    touched = sharing_buckets(docs, removed).join(removed, "doc_id", "left")
    others = sharing_buckets(docs, removed, "left_anti").withColumn("spans", F.lit(None).cast(removed.schema["spans"].dataType))
    return touched.select("doc_id", "text", "spans").unionByName(others).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows: list[tuple[int, int, bytes]] = []
        data, offsets = text_bytes(batch.column("text"))
        whole = data.tobytes()
        for n, spans in enumerate(batch.column("spans").to_pylist()):
            # Without an argument, bytes are split at ASCII blanks, which are the separators.
            words = whole[offsets[n] : offsets[n + 1]].split()
            total, end = len(words), len(words) + 1
            for span in sorted(spans or [], key=lambda s: s["start"], reverse=True):
                del words[span["start"] : min(end, span["end"])]
                end = span["start"]
            rows.append((total, total - len(words), b" ".join(words)))
        numbers = [pa.array([row[n] for row in rows], pa.int64()) for n in (0, 1)]
        yield pa.record_batch(
            [batch.column("doc_id"), *numbers, pa.array([row[2] for row in rows], pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one's passages, and a digest of what is left."""
    return remove_repeats(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
