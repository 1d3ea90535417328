"""Near-duplicate documents: every pair whose word shingles overlap enough.

Shingles are put in one order, rare ones first. Two similar sets must share a shingle
within their first few, the prefix, so only documents that meet there are compared.

Documents with the same set form a class, and classes with the same size and prefix
form a group; groups are paired first and their members compared after, those of one group
by the shingles that follow their common prefix. Which document
reaches which is what counts, so a pair is compared only while its two
documents are not connected yet. A large family of copies then needs about as many comparisons as
it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.functions.components import components
from dispensary.llm.tables import load, sharing_buckets, texts
from dispensary.llm.words import BLANK_SEPARATED, BYTE_STEP, WORD_STEP, Words, hash_spans, mix, powers, slices, text_bytes, windows

#: Counters of how common shingles are. Some share a counter, which only affects the order.
COUNTERS, PARTS = 1 << 20, 256


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit hashes."""
    letters, runs = powers(BYTE_STEP), powers(WORD_STEP)
    words = Words(*text_bytes(column), BLANK_SEPARATED, lower=True)
    starts, text = windows(words.first, size)
    counts, ends = words.counts(), starts + size
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts, ends = np.concatenate([starts, words.first[short]]), np.concatenate([ends, words.first[short + 1]])
    text = np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    hashes = hash_spans(words.hashes(letters), starts[order], ends[order], runs)
    for part in np.split(hashes, np.cumsum(np.bincount(text, minlength=len(column)))[:-1]):
        yield np.unique(part)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Over all documents, how many hold a shingle of each counter; a fixed number of counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            held = np.concatenate([*shingle_sets(batch.column("text"), size), np.zeros(0, np.uint64)])
            counts += np.bincount((held >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        yield from packed(dict(enumerate(np.split(counts, PARTS))) if counts.any() else {})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield from packed(sums)

    def packed(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        as_bytes = [np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in counts.values()]
        yield pa.record_batch([pa.array(list(counts), pa.int32()), pa.array(as_bytes, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    counts = np.zeros((PARTS, COUNTERS // PARTS), np.uint32)
    for row in rows:
        counts[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return counts.ravel()


def in_order(held: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingles ranked by how common they are, then by their hash."""
    rank = np.minimum(counts[held >> np.uint64(44)], 0x7FFF).astype(np.uint64) << np.uint64(48)
    return np.sort(rank | (held & np.uint64(0xFFFFFFFFFFFF))).astype(np.int64)


def prefix_length(n: int, percent: int) -> int:
    """Of sets with ``n`` shingles, how many of the first ones cannot all be missing from a similar set."""
    return n - (percent * n + 99) // 100 + 1 if n else 0


def lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def with_prefixes(docs: DataFrame, common: Broadcast, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (the same for equal sets) and the prefix of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys, prefixes = [], [], []
            for held in shingle_sets(batch.column("text"), size):
                n = len(held)
                sizes.append(n)
                keys.append(int(np.sum(mix(held))).to_bytes(8, "little") + int(np.sum(mix(held ^ np.uint64(WORD_STEP)))).to_bytes(8, "little"))
                prefixes.append(in_order(held, common.value)[: prefix_length(n, percent)])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists(prefixes)],
                ["doc_id", "n_shingles", "set_key", "prefix"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, prefix array<long>")


def after_prefixes(docs: DataFrame, common: Broadcast, size: int, percent: int) -> DataFrame:
    """id, n_shingles and ``following``, the shingles after the prefix by which documents with the same prefix meet.

    Two sets of n shingles are similar if they share 2n * percent / (100 + percent). With the prefix in common,
    the first shingle they share after it can have at most the others before it.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, following = [], []
            for held in shingle_sets(batch.column("text"), size):
                n = len(held)
                start, least = prefix_length(n, percent), -(-2 * percent * n // (100 + percent))
                sizes.append(n)
                following.append(in_order(held, common.value)[start : start + n - least + 1])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), lists(following)], ["id", "n_shingles", "following"])

    return docs.mapInArrow(describe, "id long, n_shingles long, following array<long>")


def similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    docs = sharing_buckets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            sets = zip(*(shingle_sets(batch.column(name), size) for name in ("text_a", "text_b")))
            shared = ((len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))) for x, y in sets)
            yield batch.select(["a", "b"]).filter(pa.array([100 * n >= percent * (x + y - n) for x, y, n in shared], pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose Jaccard similarity is ``percent`` / 100 or more.

    Words are runs without blanks, lower-cased in ASCII; a shingle is ``size`` consecutive ones, or the
    whole text if it has fewer. Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links. Null and empty texts have no shingles and link with nothing;
    repeated rows stay repeated; rows without a doc_id are described but not linked.
    """
    docs = texts(docs)
    common = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))  # 4 MB at any input size
    described = stable(with_prefixes(docs, common, size, percent))
    keyed = described.where("doc_id is not null and n_shingles > 0")
    by_set = keyed.groupBy("n_shingles", "set_key").agg(F.min(F.struct("doc_id", "prefix")).alias("first"))
    classes = stable(
        by_set.select("n_shingles", "set_key", F.col("first.doc_id").alias("id"), F.col("first.prefix").alias("prefix"))
    )
    # Members of a group share a prefix; its smallest member speaks for it.
    prefix_key = F.struct("n_shingles", F.xxhash64("prefix"), F.hash("prefix"))
    groups = classes.groupBy(prefix_key.alias("key")).agg(F.min("id").alias("group"), F.first("prefix").alias("prefix"))
    members = stable(
        classes.select("id", "n_shingles", prefix_key.alias("key")).join(groups.select("key", "group"), "key").select("id", "n_shingles", "group")
    )
    met = groups.select("group", F.col("key.n_shingles").alias("n_shingles"), F.posexplode("prefix").alias("place", "shingle"))
    shared = met.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    met = stable(met.join(shared, "shingle"))

    within = members.where("id <> group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    first = stable(within.unionByName(star_pairs(met, percent)))
    links = stable(similar(first, docs, size, percent))
    known = components(links)
    whole = stable(members.join(known, "id", "left").withColumn("component_id", F.coalesce("component_id", "id")))
    # A group whose members lie in different components meets itself, too.
    parted = whole.groupBy("group").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    apart = stable(whole.join(parted.select("group"), "group"))
    following = after_prefixes(sharing_buckets(docs, apart.select(F.col("id").alias("doc_id"))), common, size, percent)
    inside = apart.join(following, ["id", "n_shingles"]).select(*whole.columns, F.posexplode("following").alias("place", "shingle"))
    inside = stable(inside.withColumn("shingle", F.xxhash64("group", "shingle")))
    between = met.select("shingle", "place", "group").join(whole, "group")
    rest = stable(open_pairs(between.unionByName(inside), percent))
    more = stable(similar(rest, docs, size, percent))
    if not more.isEmpty():
        known = components(links.unionByName(more))
    found = classes.join(known, "id", "left").select("n_shingles", "set_key", F.coalesce("component_id", "id").alias("component_id"))
    return described.join(found, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that first meet at these places can share enough.

    All shingles before the first common one are in only one of the two sets. A common shingle that
    is not the first may fail, but then the first one speaks for the pair.
    """
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    shared = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    return (100 + percent) * shared >= percent * (n + m)


def star_pairs(met: DataFrame, percent: int) -> DataFrame:
    """For each group one partner: the smallest group that is the first to hold one of its shingles."""
    first = met.groupBy("shingle").agg(F.min(F.struct("group", "n_shingles", "place")).alias("first"))
    pairs = met.alias("own").join(first, "shingle").where((F.col("own.group") > F.col("first.group")) & may_link("own", "first", percent))
    return pairs.groupBy(F.col("own.group").alias("b")).agg(F.min("first.group").alias("a")).select("a", "b")


def open_pairs(spread: DataFrame, percent: int) -> DataFrame:
    """All pairs of members that meet in a shingle and are not connected yet."""
    mixed = spread.groupBy("shingle").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    spread = spread.join(mixed.where("low < high").select("shingle"), "shingle")
    a, b = spread.alias("a"), spread.alias("b")
    return (
        a.join(b, "shingle")
        .where((F.col("a.component_id") < F.col("b.component_id")) & may_link("a", "b", percent))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest doc_id of each component, with all columns.

    Documents without words and rows without a doc_id stay; rows that repeat a kept document stay, too.
    """
    dropped = stable(near_duplicates(docs, size, percent).where("component_id <> doc_id").select("doc_id"))
    touched = sharing_buckets(docs, dropped).join(dropped, "doc_id", "left_anti")
    return touched.select(docs.columns).unionByName(sharing_buckets(docs, dropped, "left_anti"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by at least 85 % of common four-word shingles."""
    return near_duplicates(load(spark, folder, "documents"), size=4, percent=85)
