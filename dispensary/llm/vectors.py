"""Near-duplicate embeddings: every pair of vectors above a cosine threshold.

Vectors are cut into blocks. Each block is a cover tree: a node has a centre and the
distance of its farthest vector, and its children cover it with half the radius. Two trees are
walked together from their roots. By the triangle inequality, two nodes whose
centres lie too far apart hold no pair and are dropped; where even the farthest vectors are close enough, all pairs
count at once; otherwise their children are compared. Only vectors that remain at the
leaves are compared one by one.

Vectors travel in the precision in which they are stored and are scaled to length one, in double
precision, where they are compared. A tree travels without its centres, which are vectors of its own.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.ids import stable
from dispensary.functions.components import components
from dispensary.llm.tables import load

#: Most vectors of a block, on average; blocks of one label are paired.
BLOCK = 512
#: Most blocks that a task takes from either side at once, on average. A tree travels once for each group of its label.
GROUP = 96
#: Signs of so many fixed projections tell which vectors come into the same block.
PROJECTIONS = 16
#: Radii are halved from the first to the last.
FIRST_RADIUS, LAST_RADIUS = 1.0, 0.06
#: Room for rounding in distances.
SLACK = 1e-9


@dataclass
class CoverTree:
    """Unit vectors in an order that keeps nodes together, and the nodes of each level.

    A level has the first vector of each node, with the end appended, its centres and its radii.
    """

    vectors: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> CoverTree:
        order, starts, levels = np.arange(len(vectors)), np.array([0, len(vectors)]), []
        radius = 2 * FIRST_RADIUS
        while True:
            centres = vectors[order[starts[:-1]]]
            node = np.repeat(np.arange(len(centres)), np.diff(starts))
            distance = np.linalg.norm(vectors[order] - centres[node], axis=1)
            levels.append((starts, centres, np.maximum.reduceat(distance, starts[:-1])))
            radius /= 2
            if radius < LAST_RADIUS:
                return cls(vectors[order], ids[order], copies[order], levels)
            parts = [part for a, b in zip(starts, starts[1:]) for part in cover(vectors, order[a:b], radius)]
            order, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def packed(self, stored: np.ndarray) -> bytes:
        """The tree with its vectors as ``stored``; a node's centre is its first vector and is left out."""
        levels = [(starts.astype(np.int32), radii) for starts, _, radii in self.levels]
        return pickle.dumps((stored, self.ids, self.copies, levels))

    @classmethod
    def unpacked(cls, tree: bytes) -> CoverTree:
        stored, ids, copies, levels = pickle.loads(tree)
        vectors = units(stored)
        return cls(vectors, ids, copies, [(starts.astype(np.int64), vectors[starts[:-1]], radii) for starts, radii in levels])


def units(stored: np.ndarray) -> np.ndarray:
    """Each row scaled to length one, in double precision; no row is zero."""
    rows = stored.astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None] + 0.0


def cover(vectors: np.ndarray, members: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Cut the members into parts, each within the radius of its first one."""
    while len(members):
        near = np.linalg.norm(vectors[members] - vectors[members[0]], axis=1) <= radius
        near[0] = True
        yield members[near]
        members = members[~near]


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item as many rows as it counts: the item, and the row's number within it."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def links(one: CoverTree, two: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors of the other tree each vector is linked with, and connected vectors of both.

    Returns counts for the first and for the second tree, and for each vector of both, one after the other, the smallest
    position that its links within the two trees reach. With the same tree twice, no vector is linked with itself.
    """
    reach, n = np.sqrt(2 - 2 * cosine), len(one.ids)
    same = one is two
    counts = np.zeros(n), np.zeros(len(two.ids))
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    i = j = np.zeros(1, np.int64)
    for level, ((starts_i, centres_i, radii_i), (starts_j, centres_j, radii_j)) in enumerate(zip(one.levels, two.levels)):
        apart = np.concatenate([np.linalg.norm(centres_i[i[k : k + 4096]] - centres_j[j[k : k + 4096]], axis=1) for k in range(0, len(i), 4096)] or [[]])
        widest = radii_i[i] + radii_j[j]
        near = apart <= reach + widest + SLACK
        all_close = apart + widest <= reach - SLACK
        for a, b in zip(i[all_close], j[all_close]):
            (p, q), (r, s) = starts_i[a : a + 2], starts_j[b : b + 2]
            counts[0][p:q] += two.copies[r:s].sum()
            counts[1][r:s] += one.copies[p:q].sum()
            if same and a == b:
                counts[0][p:q] -= one.copies[p:q]
                counts[1][p:q] -= one.copies[p:q]
            # Enough to connect all of both nodes.
            first += [np.full(s - r, p), np.arange(p, q)]
            second += [np.arange(r, s), np.full(q - p, r)]
        i, j = i[near & ~all_close], j[near & ~all_close]
        if level + 1 < len(one.levels):
            below = [np.searchsorted(tree.levels[level + 1][0], starts) for tree, starts in ((one, starts_i), (two, starts_j))]
        else:
            below = [starts_i, starts_j]
        width_i, width_j = (np.diff(x)[y] for x, y in zip(below, (i, j)))
        pair, place = spread(width_i * width_j)
        i, j = below[0][i[pair]] + place // width_j[pair], below[1][j[pair]] + place % width_j[pair]
    for k in range(0, len(i), 1 << 16):
        a, b = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
        linked = np.einsum("ij,ij->i", one.vectors[a], two.vectors[b]) >= cosine
        linked &= (a != b) | (not same)
        a, b = a[linked], b[linked]
        counts[0][:] += np.bincount(a, two.copies[b], n)
        counts[1][:] += np.bincount(b, one.copies[a], len(two.ids))
        first.append(a)
        second.append(b)
    a, b = np.concatenate(first), np.concatenate(second) + (0 if same else n)
    return *counts, connected(a, b, n if same else n + len(two.ids))


def connected(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest vertex that each one reaches."""
    least = np.arange(size)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        np.minimum.at(least, before, least)
        least = least[least]
        if (least == before).all():
            return least


def described(rows: DataFrame) -> DataFrame:
    """vec_id, label, the stored vector as bytes (null if it cannot be compared), a digest of its direction and the signs of its projections."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors, digests, cells = [], [], []
            for vector, label in zip(batch.column("embedding"), batch.column("label").to_pylist()):
                values = vector.values
                x = values.to_numpy(zero_copy_only=False) if vector.is_valid and not values.null_count else np.zeros(1)
                largest = np.abs(x).max(initial=0.0)
                if label is None or not np.isfinite(largest) or largest == 0:
                    vectors.append(None)
                    digests.append(None)
                    cells.append(0)
                    continue
                unit = x.astype(float) / largest.astype(float)
                unit = unit / np.linalg.norm(unit) + 0.0
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).standard_normal((PROJECTIONS, len(x)))
                signs = planes[len(x)] @ unit > 0
                vectors.append(x.tobytes())
                digests.append(hashlib.sha256(unit.tobytes()).digest())
                cells.append(int(signs @ (1 << np.arange(PROJECTIONS))))
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), pa.array(vectors, pa.binary()), pa.array(digests, pa.binary()), pa.array(cells, pa.int32())],
                ["vec_id", "label", "vector", "digest", "cell"],
            )

    return rows.mapInArrow(describe, "vec_id long, label string, vector binary, digest binary, cell int")


def in_blocks(classes: DataFrame, stored: str) -> DataFrame:
    """One row per block: its label, number, centre, radius and packed cover tree.

    The larger a label, the more signs tell its blocks apart; blocks that are still too large are dealt out by hash.
    ``stored`` is the number type of the vectors' bytes.
    """
    sizes = classes.groupBy("label", "width").agg(F.count("*").alias("n"))
    signs = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / BLOCK))).cast("int")
    sizes = sizes.select("label", "width", F.pow(F.lit(2.0), signs).cast("int").alias("cells"))
    cells = classes.join(sizes, ["label", "width"]).withColumn("cell", F.expr("cell % cells"))
    parts = cells.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    cells = cells.join(parts, ["label", "width", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    def build(table: pa.Table) -> pa.Table:
        vectors = np.stack([np.frombuffer(x, stored) for x in table.column("vector").to_pylist()])
        ids = table.column("id").to_numpy()
        tree = CoverTree.of(units(vectors), np.arange(len(ids)), table.column("copies").to_numpy())
        order, tree.ids = tree.ids, ids[tree.ids]
        block = {name: table.column(name)[:1] for name in ("label", "width")}
        number = (table.column("cell")[0].as_py() << 32) + table.column("part")[0].as_py()
        _, centres, radii = tree.levels[0]
        return pa.table(
            block | {"block": [number], "centre": [centres[0].tolist()], "radius": [float(radii[0])], "tree": [tree.packed(vectors[order])]}
        )

    schema = "label string, width int, block long, centre array<double>, radius double, tree binary"
    return cells.select("label", "width", "cell", "part", "id", "copies", "vector").groupBy("label", "width", "cell", "part").applyInArrow(build, schema)


def near_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    ``rows`` has vec_id, embedding and label. Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable) and kept (it is that smallest one). Vectors that are null, zero or hold null or
    non-finite components, and those without a label, link with nothing. Vectors of different
    lengths do not link. Equal vectors are compared once and counted as often as they occur.
    """
    single = isinstance(rows.schema["embedding"].dataType.elementType, T.FloatType)
    numbers = "float" if single else "double"
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{numbers}>").alias("embedding"), F.col("label").cast("string").alias("label"))
    vectors = described(rows)
    classes = stable(
        vectors.where("vector is not null")
        .groupBy("label", "digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("cell").alias("cell"), F.first("vector").alias("vector"))
        .withColumn("width", F.octet_length("vector"))
    )
    blocks = stable(in_blocks(classes, "f4" if single else "f8"))
    heads = blocks.drop("tree")
    a, b = heads.alias("a"), heads.alias("b")
    apart = F.sqrt(F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    close = apart <= F.col("a.radius") + F.col("b.radius") + float(np.sqrt(2 - 2 * cosine)) + SLACK
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.width") == F.col("b.width")) & (F.col("a.block") <= F.col("b.block"))
    pairs = a.join(b, same & close).select("a.label", "a.width", F.col("a.block").alias("one"), F.col("b.block").alias("two"))
    # Blocks are dealt into groups, and a task compares two groups, so a tree travels once for each group it meets.
    groups = heads.groupBy("label", "width").agg(F.greatest(F.lit(2), F.ceil(F.count("*") / GROUP)).alias("groups"))
    group = lambda side: F.pmod(F.xxhash64(side), "groups")
    cell = ["label", "width", "low", "high"]
    pairs = stable(
        pairs.join(groups, ["label", "width"]).select(
            "label", "width", F.least(group("one"), group("two")).alias("low"), F.greatest(group("one"), group("two")).alias("high"), "one", "two"
        )
    )
    trees = pairs.select(*cell, F.explode(F.array("one", "two")).alias("block")).distinct().join(
        blocks.select("label", "width", "block", "tree"), ["label", "width", "block"]
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        packed = {block: CoverTree.unpacked(tree) for block, tree in zip(left.column("block").to_pylist(), left.column("tree").to_pylist())}
        parts = [(np.zeros(0, np.int64),) * 3]
        for number, other in zip(right.column("one").to_pylist(), right.column("two").to_pylist()):
            one, two = packed[number], packed[other]
            count_one, count_two, least = links(one, two, cosine)
            ids, counts = (one.ids, count_one) if one is two else (np.concatenate([one.ids, two.ids]), np.concatenate([count_one, count_two]))
            linked = np.flatnonzero(counts)
            parts.append((ids[linked], counts[linked].astype(np.int64), ids[least[linked]]))
        return pa.table([np.concatenate(part) for part in zip(*parts)], ["id", "n", "reached"])

    # The trees come from the pairs, so these need columns of their own to be grouped with them.
    asked = pairs.select(*[F.col(c).alias(c) for c in pairs.columns])
    found = stable(trees.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(compare, "id long, n long, reached long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    judged = classes.join(counts, "id", "left").join(known, "id", "left").select(
        "label", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.drop("vector", "cell").join(judged, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label."""
    return near_vectors(load(spark, folder, "embeddings"))
