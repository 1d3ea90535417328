"""The prefix tree of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns, named by a hash that is chained from turn to
turn. Identical conversations are first collapsed into one weighted sequence, so
only distinct sequences are expanded into prefixes. A sequence that is no proper prefix of
another is a leaf. All sums over the nodes below a node are sums over the sequences that
pass through it: each node's own share is counted by the one sequence that holds
its smallest conversation. Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.llm.skew import spread_join
from dispensary.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
#: So many ids are joined into one text before the texts of a node come together.
PIECE = 1000

STEPS = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"


def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn and one for the root, from turns sorted by conversation and turn.

    Holds one batch and the last row, however long a conversation is.
    """
    last, names = None, ["conv_id", "depth", "node", "parent", "words"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]

    def batch_of(rows: list[tuple], ends: list[bool]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.record_batch([*map(pa.array, columns, types), pa.array(ends, pa.bool_())], [*names, "ends"])

    for batch in batches:
        rows, ends = [], []
        for conv_id, digest, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if last is None or last[0] != conv_id:
                if last is not None:
                    rows.append(last)
                    ends.append(True)
                last = (conv_id, 0, ROOT, None, 0)
            if digest is not None:
                rows.append(last)
                ends.append(False)
                node = hashlib.blake2b(last[2] + digest, digest_size=16).digest()
                last = (conv_id, last[1] + 1, node, last[2], words)
        yield batch_of(rows, ends)
    if last is not None:
        yield batch_of([last], [True])


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids of one node as comma-joined texts, from rows sorted by node and id."""
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [0]
        for i in range(1, len(ids)):
            if nodes[i] != nodes[i - 1] or i - starts[-1] == PIECE:
                starts.append(i)
        ends = [*starts[1:], len(ids)]
        pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, ends)] if ids else []
        starts = starts if ids else []
        columns = [pa.array([nodes[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64())]
        yield pa.record_batch([*columns, pa.array(pieces, pa.string())], ["node", "first", "piece"])


def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 hash of each node's joined pieces, from rows sorted by node and first id."""
    current, running = None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        nodes, hashes = zip(*rows) if rows else ([], [])
        return pa.record_batch([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        rows = []
        for node, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if node != current:
                if current is not None:
                    rows.append((current, running.hexdigest()))
                current, running = node, hashlib.sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
        yield batch_of(rows)
    if current is not None:
        yield batch_of([(current, running.hexdigest())])


def end_lists(ends: DataFrame) -> DataFrame:
    """Node and hash of the ascending, comma-joined ids of the conversations that end there.

    Ids of a frequent conversation are sorted and joined in many tasks; only the joined
    pieces, a thousandth of the rows, meet in the task that hashes them in order.
    """
    ids = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ids.mapInArrow(join_ids, "node binary, first long, piece string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        hash_pieces, "node binary, ends_sha256 string"
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the textless root included.

    ``turns`` has conv_id, turn, role and text. Turns are taken in the order of ``turn``, null first, and
    of role and text hash where that is equal; null roles and texts are empty, and repeated rows are
    repeated turns. ``conversations`` may name ids without any turn, which end at the root. Rows
    without conv_id are left out. Without any conversation there is no row.

    Returns conv_id (the smallest in the node), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes from this one down), saved_tokens (words not
    processed again when each node from this one down is processed once), ends_sha256 (of the ids of
    the conversations that end here), and the keys ``node`` and ``parent``.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)))
    rows = turns.select(
        F.col("conv_id").cast("long"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.col("turn").alias("place"), role.alias("who"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ordered = (
        rows.where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place", "who", "digest")
        .select("conv_id", "digest", "words")
    )
    steps = stored(ordered.mapInArrow(chain, STEPS), "conversation-steps")

    # Identical conversations become one sequence, told by its smallest conversation.
    ends = steps.where("ends")
    sequences = ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), (F.max("depth") + 1).alias("steps")
    )
    longer = steps.where("not ends").select("node").distinct()
    weighted = stored(
        sequences.join(longer, "node", "left_anti").withColumn("leaf", F.lit(1))
        .unionByName(sequences.join(longer, "node", "left_semi").withColumn("leaf", F.lit(0)))
        .drop("node"),
        "conversation-sequences",
    )
    prefixes = spread_join(steps.drop("ends"), weighted, "conv_id", "steps", by="depth")
    nodes = stored(
        prefixes.groupBy("node").agg(
            F.min("conv_id").alias("first"),
            F.max("depth").alias("depth"),
            F.max("parent").alias("parent"),
            F.sum("weight").alias("n_convs"),
            F.sum("leaf").alias("n_leaves"),
            ((F.sum("weight") - 1) * F.max("words")).alias("saved"),
            F.count("*").alias("passing"),
        ),
        "conversation-nodes",
    )

    # What each sequence saves from a node down, in the nodes whose smallest conversation it is.
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(F.col("first") == F.col("conv_id"), F.col("saved")).otherwise(0)
    saved = (
        spread_join(prefixes.select("conv_id", "depth", "node"), nodes.select("node", "first", "saved", "passing"), "node", "passing", by="conv_id")
        .select("node", F.sum(own).over(down).alias("below"))
        .groupBy("node")
        .agg(F.sum("below").alias("saved_tokens"))
    )
    families = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).where("node is not null")
    parents = nodes.join(families, "node").select(
        F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"), F.col("n_children").alias("siblings")
    )
    below_parent = spread_join(nodes.select("node", "parent"), parents, "parent", "siblings", by="node")
    return (
        nodes.join(saved, "node")
        .join(families, "node", "left")
        .join(below_parent.select("node", "parent_conv_id"), "node", "left")
        .join(end_lists(ends), "node", "left")
        .select(
            F.col("first").alias("conv_id"),
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            "node",
            "parent",
        )
    )
