"""Dense, ordered id assignment without a single-partition window.

New rows get ``base + 1, base + 2, ...`` in a given order. The rows are range
partitioned on the order (a distributed sort), written to the checkpoint
folder so that partition contents are fixed even if a task is retried, then
numbered within each partition and shifted by the row counts of the earlier
partitions. Only the per-partition counts (one row per partition) are
combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def checkpoint_dir(df: DataFrame) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = df.sparkSession.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def stable(df: DataFrame) -> DataFrame:
    """Fix a frame's contents by checkpointing it to the shared checkpoint folder."""
    if checkpoint_dir(df) is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before numbering rows")
    return df.checkpoint(eager=True)


def number_in_order(
    df: DataFrame,
    order: list[Column | str],
    name: str,
    base: Column | int = 0,
) -> DataFrame:
    """Add ``name`` = base + 1-based position of each row in ``order`` (a total order)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = stable(df.orderBy(*order_cols).withColumn("_part", F.spark_partition_id()))
    counts = parts.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    base_col = F.lit(base) if isinstance(base, int) else base
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    return (
        parts.join(F.broadcast(offsets), "_part")
        .withColumn(name, (base_col + F.col("_offset") + within).cast("bigint"))
        .drop("_part", "_offset")
    )


def max_id(df: DataFrame, col: str) -> Column:
    """Scalar column: largest stored id, 0 for an empty table."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()
