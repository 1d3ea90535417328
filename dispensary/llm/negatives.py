"""Hard negatives: vectors of another label that come close to an anchor, but not too close.

All vectors are sorted by label and along a Hilbert curve and written as Parquet rows of
packed blocks, so that a block holds vectors of one label that lie near each other. Beside its vectors a
block keeps the least and greatest value of each dimension. For an anchor these give an
interval that holds the scores of the whole block, so a block is read for a set of anchors only if
some window of scores that they look for can meet it. Positives and negatives are found by the
same search: positives in the window of all scores, negatives in windows set by the positives.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.llm.tables import stored

#: Components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256
#: The curve runs through cells of 2 / 2**CURVE_BITS in each dimension, from -1 to 1.
CURVE_BITS = 4
#: Vectors of a block, anchors of a set, blocks and anchors that meet in one task at once.
BLOCK_ROWS, ANCHOR_ROWS, LANE_BLOCKS, SLICE_ROWS = 1024, 8192, 64, 1024
LOWEST, HIGHEST = -(2**52), 2**52

#: A block or set of anchors as one row. ``label`` is that of all vectors of a block.
PACKED = pa.schema(
    [("block", pa.int64()), ("label", pa.int64()), ("size", pa.int64())]
    + [(name, pa.binary()) for name in ("low", "high", "ids", "labels", "vectors", "windows")]
)
PACKED_ROW = "block long, label long, size long, low binary, high binary, ids binary, labels binary, vectors binary, windows binary"


def pack(values: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, values)
    return out.getvalue()


def unpack(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def curve_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places of cells (one row each, a column for each dimension) on the Hilbert curve through all cells."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            exchanged = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, exchanged)
            axis ^= exchanged
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(1, bits):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.concatenate([(x >> bit) & 1 for bit in reversed(range(bits))]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def add_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled vectors and their places on the curve; vectors with missing or non-finite components are left out."""
    for batch in batches:
        vec_ids, labels, vectors = (batch.column(i).to_pylist() for i in range(3))
        rows = []
        for vec_id, label, vector in zip(vec_ids, labels, vectors):
            values = np.array(vector, np.float64)  # None becomes nan
            if np.isfinite(values).all():
                rows.append((vec_id, label, values))
        places = [b""] * len(rows)
        for length in {len(values) for *_, values in rows} - {0}:
            same = [i for i, row in enumerate(rows) if len(row[2]) == length]
            cells = (np.stack([rows[i][2] for i in same]) + 1) * 2 ** (CURVE_BITS - 1)
            for i, key in zip(same, curve_keys(np.clip(cells, 0, 2**CURVE_BITS - 1), CURVE_BITS)):
                places[i] = key
        scaled = [np.floor(SCALE * values) for *_, values in rows]
        columns = [
            pa.array([row[0] for row in rows], pa.int64()),
            pa.array([row[1] for row in rows], pa.int64()),
            pa.array(scaled, pa.list_(pa.float64())),
            pa.array(places, pa.binary()),
        ]
        yield pa.record_batch(columns, ["vec_id", "label", "vector", "place"])


def matrix(vectors: list) -> np.ndarray:
    """Vectors as rows; a shorter vector counts as if it went on with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors))), np.float64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    whole = out.astype(np.float32)
    return whole if (whole == out).all() else out


def packer(rows: int, by_label: bool):
    """A function that packs up to ``rows`` sorted vectors into one row, of one label only with ``by_label``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            nonlocal number
            held.sort(key=lambda row: row[0])
            ids, labels, vectors, *windows = zip(*held)
            vectors, number = matrix(vectors), number + 1
            arrays = vectors.min(0), vectors.max(0), np.array(ids), np.array(labels), vectors, np.array(windows)
            values = [number, labels[0], len(ids), *map(pack, arrays)]
            held.clear()
            return pa.record_batch([pa.array([value], kind) for value, kind in zip(values, PACKED.types)], schema=PACKED)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (len(held) == rows or (by_label and held[0][1] != row[1])):
                    yield block()
                held.append(row)
        if held:
            yield block()

    return packed


class Anchors:
    """A set of anchors with the windows of scores that each looks for."""

    def __init__(self, row: dict, same_label: bool, best: int):
        self.ids, self.vectors, self.labels = (unpack(row[name]) for name in ("ids", "vectors", "labels"))
        self.vectors = self.vectors.astype(np.float64)
        windows = unpack(row["windows"])[0].astype(np.float64)
        self.least, self.most = windows[..., 0], windows[..., 1]
        self.same_label, self.best = same_label, best

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which scores every vector of each block lies, for each anchor (rows) and block (columns)."""
        width = min(self.vectors.shape[1], low.shape[1])
        up, down = np.maximum(self.vectors, 0)[:, :width], np.minimum(self.vectors, 0)[:, :width]
        low, high = low[:, :width].astype(np.float64).T, high[:, :width].astype(np.float64).T
        return up @ low + down @ high, up @ high + down @ low

    def needs(self, labels: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether an anchor (rows) must read a block (columns) for any of its windows.

        A block that lies inside a window and has enough vectors makes all blocks below it needless.
        """
        meets = (self.labels[:, None] == labels) == self.same_label
        least, most = self.bounds(low, high)
        needed = np.zeros(least.shape, bool)
        for window in range(self.least.shape[1]):
            begin, end = self.least[:, window, None], self.most[:, window, None]
            full = meets & (least >= begin) & (most <= end) & (sizes > self.best)
            floor = np.maximum(begin, np.where(full, least, -np.inf).max(1, keepdims=True))
            needed |= meets & (most >= floor) & (least <= end)
        return needed

    def search(self, chosen: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Anchor, window, id and score of the best vectors of a block in each window of the chosen anchors.

        Ids ascend in a block. Scores are made distinct by their place in it, so one sort settles ties as well.
        """
        width, size = min(self.vectors.shape[1], vectors.shape[1]), len(ids)
        for at in range(0, len(chosen), SLICE_ROWS):
            rows = chosen[at : at + SLICE_ROWS]
            scores = (self.vectors[rows, :width] @ vectors[:, :width].astype(np.float64).T).astype(np.int64)
            keys = scores * size + np.arange(size)[::-1]
            keys[self.ids[rows, None] == ids] = np.iinfo(np.int64).max  # an anchor is no partner of its own
            keys.sort(axis=1)
            for window in range(self.least.shape[1]):
                begin, end = self.least[rows, window], self.most[rows, window]
                beyond = (keys < ((end + 1) * size)[:, None]).sum(1)
                for rank in range(1, self.best + 1):
                    place = beyond - rank
                    key = keys[np.arange(len(rows)), np.maximum(place, 0)]
                    found = (place >= 0) & (key >= begin * size)
                    score, back = np.divmod(key[found], size)
                    yield self.ids[rows[found]], np.full(found.sum(), window), ids[size - 1 - back], score


def best_of_groups(anchor: np.ndarray, window: np.ndarray, vec_id: np.ndarray, score: np.ndarray, best: int) -> list[np.ndarray]:
    """The ``best`` rows of each anchor and window: highest scores, then smallest ids."""
    order = np.lexsort((vec_id, -score, window, anchor))
    anchor, window, vec_id, score = (column[order] for column in (anchor, window, vec_id, score))
    # A row is too far down if the row so many places before it is in the same group.
    kept = np.ones(len(order), bool)
    kept[best:] = (anchor[best:] != anchor[:-best]) | (window[best:] != window[:-best])
    return [column[kept] for column in (anchor, window, vec_id, score)]


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same_label: bool, best: int) -> DataFrame:
    """anchor_id, window, vec_id, score and rank of the ``best`` vectors in each window of each anchor.

    ``anchors`` has vec_id, label, vector, place and windows (an array of least and greatest scores).
    Sets of anchors and groups of blocks form a grid, of which a task takes one cell at a time.
    """
    order = ["label", "place", "vec_id"]
    sets = anchors.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "vector", "windows")
    sets = stored(sets.mapInArrow(packer(ANCHOR_ROWS, False), PACKED_ROW), "anchor-sets")
    lanes = max(1, -(-blocks.count() // LANE_BLOCKS))
    lane = F.pmod(F.xxhash64("block"), F.lit(lanes))
    every_lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)).cast("array<bigint>"))
    everywhere = sets.withColumn("lane", every_lane).withColumnRenamed("block", "set")
    numbers = [row[0] for row in sets.select("block").collect()]  # one number for thousands of anchors
    every_set = F.explode(F.array(*map(F.lit, numbers)).cast("array<bigint>"))

    def choose(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"set": pa.array([], pa.int64()), "block": pa.array([], pa.int64())})
        group = Anchors(left.to_pylist()[0], same_label, best)
        zones = right.to_pylist()
        needed = np.zeros(len(zones), bool)
        for length in {len(zone["low"]) for zone in zones}:
            same = np.array([i for i, zone in enumerate(zones) if len(zone["low"]) == length])
            labels, sizes = (np.array([zones[i][name] for i in same]) for name in ("label", "size"))
            low, high = (np.stack([unpack(zones[i][name]) for i in same]) for name in ("low", "high"))
            needed[same] = group.needs(labels, sizes, low, high).any(0)
        chosen = [zone["block"] for zone, wanted in zip(zones, needed) if wanted]
        return pa.table({"set": pa.array([zones[0]["set"]] * len(chosen), pa.int64()), "block": pa.array(chosen, pa.int64())})

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if left.num_rows and right.num_rows:
            group = Anchors(left.to_pylist()[0], same_label, best)
            for batch in right.to_batches(max_chunksize=1):
                block = batch.to_pylist()[0]
                zone = (np.array([block["label"]]), np.array([block["size"]]), unpack(block["low"])[None], unpack(block["high"])[None])
                chosen = np.flatnonzero(group.needs(*zone)[:, 0])
                found.extend(group.search(chosen, unpack(block["ids"]), unpack(block["vectors"])))
        names = ["anchor_id", "window", "vec_id", "score"]
        columns = best_of_groups(*map(np.concatenate, zip(*found)), best)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    cell = ["set", "lane"]
    zones = blocks.select("block", "label", "size", "low", "high", lane.alias("lane"), every_set.alias("set"))
    pairs = everywhere.groupBy(*cell).cogroup(zones.groupBy(*cell)).applyInArrow(choose, "set long, block long")
    wanted = pairs.join(blocks, "block").withColumn("lane", lane)
    found = everywhere.groupBy(*cell).cogroup(wanted.groupBy(*cell)).applyInArrow(
        find, "anchor_id long, window long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels below them.

    ``vectors`` has vec_id, label and embedding. Rows where any of these is null, or where a component is null or not
    finite, take no part. A score is the inner product of the vectors with components ``floor(SCALE * x)``; scores are
    exact below 2**43 in size. Positives are the ``positives`` best other vectors of the anchor's label. Negatives score from
    ``least`` to ``most`` percent of the positive. Equal scores rank by vec_id. Rows with the anchor's vec_id are never its
    partners; if several rows with one vec_id are anchors, the one with the smallest label and vector is.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. An anchor without positives, or a
    positive without negatives, gives no row.
    """
    known = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    shaped = known.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("anchor")
    )
    schema = "vec_id long, label long, vector array<double>, place binary"
    order = ["label", "place", "vec_id"]
    placed = shaped.drop("anchor").mapInArrow(add_places, schema)
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "vector")
    blocks = stored(ordered.mapInArrow(packer(BLOCK_ROWS, True), PACKED_ROW), "vector-blocks")
    first = F.min(F.struct("label", "vector", "place")).alias("row")
    anchors = shaped.where("anchor").drop("anchor").mapInArrow(add_places, schema).groupBy("vec_id").agg(first).select("vec_id", "row.*")
    anchors = stored(anchors, "anchors")
    everything = F.array(F.array(F.lit(LOWEST), F.lit(HIGHEST)))
    near = stored(best_in_windows(anchors.withColumn("windows", everything), blocks, True, positives), "positives")

    # The window of a positive keeps its rank as place; missing positives have empty windows.
    bounds = F.array(F.ceil(F.col("score") * least / 100), F.floor(F.col("score") * most / 100))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("rank", bounds))).alias("of"))
    empty = F.array(F.lit(HIGHEST), F.lit(LOWEST))
    filled = F.array(*[F.coalesce(F.try_element_at("of", F.lit(rank)), empty) for rank in range(1, positives + 1)])
    wanted = anchors.join(windows.select("vec_id", filled.alias("windows")), "vec_id")
    far = best_in_windows(wanted, blocks, False, negatives)
    return far.select(
        "anchor_id", (F.col("window") + 1).alias("_positive"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    ).join(
        near.select("anchor_id", F.col("rank").alias("_positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "_positive"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
