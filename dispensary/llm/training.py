"""Which documents a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 4, 2
#: Bytes of text of each class that a classifier learns from at most.
LEARNED_BYTES = 48 << 20


def held_out(key: str = "doc_id") -> Column:
    """True for the fixed quarter of all keys that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows of each value of ``by``: those with the smallest hashes of their keys.

    The choice does not depend on how rows are partitioned. From the number of rows of a value follows
    below which hash twice as many as wanted lie, so no more than about these are shuffled,
    however many rows and partitions there are. Rows without a value are left out.
    """
    counts = rows.groupBy(by).agg(F.count("*").alias("_rows"))
    # One row for each class, so the rows themselves need not be dealt out by class.
    low = rows.join(F.broadcast(counts), by).where(F.xxhash64(key) / 2.0**64 + 0.5 <= 2 * size / F.col("_rows")).drop("_rows")
    order = Window.partitionBy(by).orderBy(F.xxhash64(key), key)
    return low.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")


def texts_to_learn(docs: DataFrame, chosen: DataFrame, by: str) -> DataFrame:
    """The texts of a bounded sample of keys, with their column ``by``, up to LEARNED_BYTES of text for each class.

    Where texts are so long that not all fit, those with the smallest hashes of their keys are taken.
    """
    # The chosen keys are few by construction, so only they travel to the texts.
    found = docs.join(F.broadcast(chosen), "doc_id")
    order = Window.partitionBy(by).orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(order)
    return found.withColumn("_bytes", so_far).where(F.col("_bytes") <= LEARNED_BYTES).drop("_bytes")
