"""Benchmark passages in training documents, found with an FM-index per shard.

The phrases to find are all runs of ten words of the benchmark items. A shard is
a slice of the documents in one task. Words that no phrase holds can be in no
occurrence, so the index covers only runs of known words that are long enough. All
phrases are searched backwards at once: each step narrows their suffix ranges by ranks
in a wavelet matrix. Places come from suffix positions kept at regular distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dispensary.functions.ids import stable
from dispensary.llm.tables import load, row_key, share, sharing_buckets, texts, with_new_text
from dispensary.llm.words import ALPHANUMERIC, BYTE_STEP, Words, powers, slices, text_bytes, windows

PHRASE_WORDS = 10
#: Every so many symbols of a run the position of a suffix is kept.
SAMPLED = 8
#: Items are searched in blocks of so many bytes of text; each block is one pass over the documents.
#: The phrases of a block take about 17 times its size, and ten times that while they are made on the driver.
BLOCK_BYTES = 4 << 20
FILTER_BITS = 20
#: Text of one index; every index is searched for all phrases.
SHARD_BYTES = 1 << 20


class WaveletMatrix:
    """Ranks of symbols in a sequence, for many queries at once."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            zeros = len(symbols) - int(counts[-1])
            self.levels.append((bit, counts, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        start = np.zeros_like(place)
        for bit, counts, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + counts[start], start - counts[start])
            place = np.where(one, zeros + counts[place], place - counts[place])
        return place - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling. Symbols that end runs must be distinct."""
    rank = np.unique(symbols, return_inverse=True)[1]
    size, step = len(symbols), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: size - step] = rank[step:] + 1
        key = rank.astype(np.int64) * (size + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if new[-1] == size - 1:
            return order
        rank = np.empty(size, np.int64)
        rank[order] = new
        step *= 2


class FmIndex:
    """Finds phrases in runs of symbols from 1 on. ``ends`` marks the last place of each run, which holds 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        ends = np.flatnonzero(symbols == 0)
        distinct = symbols.astype(np.int64) + len(ends)
        distinct[ends] = np.arange(len(ends))
        order = suffix_order(distinct)
        before = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.ranks, self.before, self.size = WaveletMatrix(before, alphabet), before, len(symbols)
        # Runs begin after an end; no step backwards ever leaves its run.
        starts = np.concatenate([[0], ends[:-1] + 1])
        into_run = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.concatenate([starts, [len(symbols)]])))
        self.position = np.where(into_run[order] % SAMPLED == 0, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases of equal length, one per row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive] = self.smaller[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where the suffixes begin in the sequence."""
        steps, found = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), -1)
        open_, at = np.arange(len(suffixes)), suffixes
        while len(open_):
            place = self.position[at]
            known = place >= 0
            found[open_[known]] = place[known] + steps[open_[known]]
            open_, at = open_[~known], at[~known]
            steps[open_] += 1
            symbol = self.before[at]
            at = self.smaller[symbol] + self.ranks.rank(symbol, at)
        return found


@dataclass
class Phrases:
    """The distinct phrases of a block of items, by length, and the items that each comes from."""

    vocabulary: np.ndarray
    known: np.ndarray
    by_length: list[tuple[int, np.ndarray, list[np.ndarray]]]
    items: list[str | None]

    @classmethod
    def of(cls, items: list[str | None], column: pa.Array) -> Phrases:
        words = Words(*text_bytes(column), ALPHANUMERIC, lower=True)
        vocabulary, symbols = np.unique(words.hashes(powers(BYTE_STEP)), return_inverse=True)
        known = np.zeros(1 << FILTER_BITS, bool)
        known[vocabulary >> np.uint64(64 - FILTER_BITS)] = True
        counts, by_length = words.counts(), []
        for size in sorted({*counts[(counts > 0) & (counts < PHRASE_WORDS)].tolist(), PHRASE_WORDS}):
            starts, text = windows(words.first, size)
            if size < PHRASE_WORDS:
                starts, text = starts[counts[text] == size], text[counts[text] == size]
            if len(starts):
                rows, phrase = np.unique(symbols[starts[:, None] + np.arange(size)] + 1, axis=0, return_inverse=True)
                order = np.argsort(phrase.ravel(), kind="stable")
                cuts = np.flatnonzero(np.diff(phrase.ravel()[order])) + 1
                by_length.append((size, rows, np.split(text[order], cuts)))
        return cls(vocabulary, known, by_length, items)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Start and end words of all occurrences, and the items found in each text."""
        found: list[set[str]] = [set() for _ in range(len(words.first) - 1)]
        none = np.zeros(0, np.int64)
        if not self.by_length:
            return none, none, found
        hashes = words.hashes(powers(BYTE_STEP))
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        sure = self.vocabulary[place] == hashes[maybe]
        at, symbol = maybe[sure], place[sure] + 1
        if not len(at):
            return none, none, found
        # Runs of neighbouring known words within one text.
        text = np.searchsorted(words.first, at, "right") - 1
        run = np.concatenate([[0], np.cumsum((np.diff(at) != 1) | (np.diff(text) != 0))])
        long = (np.bincount(run) >= self.by_length[0][0])[run]
        at, symbol, run, text = at[long], symbol[long], run[long], text[long]
        if not len(at):
            return none, none, found
        last = np.flatnonzero(np.concatenate([np.diff(run) != 0, [True]])) + 1
        index = FmIndex(np.insert(symbol, last, 0), len(self.vocabulary) + 1)
        at, text = np.insert(at, last, -1), np.insert(text, last, -1)
        starts, ends = [none], [none]
        for size, phrases, sources in self.by_length:
            low, high = index.search(phrases)
            hit = np.flatnonzero(high > low)
            counts = (high - low)[hit]
            phrase = np.repeat(hit, counts)
            places = index.locate(np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts - low[hit], counts))
            starts.append(at[places])
            ends.append(at[places] + size)
            for n, where in np.unique(np.stack([phrase, text[places]], axis=1), axis=0).tolist():
                found[where].update(self.items[item] for item in sources[n].tolist() if self.items[item] is not None)
        return np.concatenate(starts), np.concatenate(ends), found


def hit_words(words: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words any of the spans covers."""
    change = np.bincount(starts, minlength=words + 1) - np.bincount(ends, minlength=words + 1)
    return np.cumsum(change)[:words] > 0


def spans_of(hit: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int]]]:
    """Merged spans of hit words of each text, counted from its first word."""
    found = []
    for a, b in zip(first, first[1:]):
        change = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]))) if hit[a:b].any() else []
        found.append([(int(x), int(y)) for x, y in zip(change[::2], change[1::2])])
    return found


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The phrases of all items, in blocks of a bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        text = pa.concat_arrays([pa.array([], pa.string()), *(x.cast(pa.string()) for x in part.column("text").chunks)])
        yield Phrases.of(part.column("item_id").to_pylist(), text)


SPAN_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
FOUND = "_row string, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def find_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of whole documents that stand in any phrase of a benchmark item.

    Returns one row per input row: doc_id, n_words, ``spans`` (merged spans of hit words) and ``items``
    (items with a phrase that occurs, in order as strings). Null and empty texts have
    no words; items without an id give hits but are not listed.
    """
    return phrases_by_row(docs, benchmark).drop("_row")


def phrases_by_row(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What ``find_phrases`` returns, with the key of each row in ``_row``."""

    def finder(phrases: Phrases) -> DataFrame:
        shared = share(docs.sparkSession, phrases)  # a block of bounded size

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = shared()
            for batch in slices(batches, limit=SHARD_BYTES):
                words = Words(*text_bytes(batch.column("text")), ALPHANUMERIC, lower=True)
                starts, ends, items = phrases.find(words)
                spans = spans_of(hit_words(len(words.starts), starts, ends), words.first)
                yield pa.record_batch(
                    [
                        batch.column("_row"),
                        batch.column("doc_id"),
                        pa.array(words.counts()),
                        pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], SPAN_TYPE),
                        pa.array(map(sorted, items), pa.list_(pa.string())),
                    ],
                    ["_row", "doc_id", "n_words", "spans", "items"],
                )

        return texts(docs).withColumn("_row", row_key()).mapInArrow(find, FOUND)

    found = [finder(phrases) for phrases in phrase_blocks(benchmark)]
    if len(found) == 1:
        return found[0]
    # Several passes: equal rows meet again, their spans are merged, and each row is given back.
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_set("spans"))),
        F.array().cast("array<struct<start: long, end: long>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    rows = reduce(DataFrame.unionByName, found).groupBy("_row", "doc_id").agg(
        F.first("n_words").alias("n_words"),
        merged.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count("*") / len(found)).cast("int").alias("_times"),
    )
    return rows.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).drop("_time", "_times")


def remove_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without the words that stand in phrases of benchmark items, with all columns.

    Every row loses its own passages, also without a doc_id or with one that other texts have, too.
    """
    found = phrases_by_row(docs, benchmark).where("size(spans) > 0")
    found = stable(found.select("_row", F.col("spans").alias("_spans")).dropDuplicates(["_row"]))
    keyed = docs.withColumn("_row", row_key())
    touched = sharing_buckets(keyed, found, key="_row").join(found, "_row", "left")
    rest = with_new_text(touched, F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without_words("text", "_spans")))
    return rest.select(docs.columns).unionByName(sharing_buckets(keyed, found, "left_anti", "_row").select(docs.columns))


@F.pandas_udf(StringType())
def without_words(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Cut spans of words out of texts, from the first to the last letter of each."""
    return pd.Series([whole if cuts is None else cut_words(whole, cuts) for whole, cuts in zip(text, spans)], dtype=object)


def cut_words(text: str, spans: list[dict[str, int]]) -> str:
    data = np.frombuffer(text.encode(), np.uint8)
    words = Words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True)
    parts, at = [], 0
    for span in spans:
        parts.append(data[at : words.starts[span["start"]]])
        at = words.ends[span["end"] - 1]
    return np.concatenate([*parts, data[at:]]).tobytes().decode()


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and which items it holds parts of."""
    found = find_phrases(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
