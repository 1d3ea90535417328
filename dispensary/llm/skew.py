"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is split when it holds more than one part in so many of all rows; fewer keys than this can do so.
PARTS = 1 << 12


def spread_join(rows: DataFrame, named: DataFrame, key: str, count: str, by: str) -> DataFrame:
    """Inner join of ``rows`` with ``named``, which holds each key once and in ``count`` how many rows share it.

    Rows of a frequent key are dealt over several tasks by the hash of their column ``by``, and its
    row of ``named`` is repeated for each of them. Only the frequent keys are broadcast, PARTS
    at most. Rows without a key are left out.
    """
    total = named.select(F.sum(count)).scalar()
    parts = F.ceil(F.col(count) * PARTS / total).cast("int")
    shared = named.withColumn("_parts", F.greatest(parts, F.lit(1)))
    frequent = shared.where("_parts > 1").select(key, F.col("_parts").alias("_split"))
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(by), F.col("_split")).cast("int"), F.lit(0))
    )
    copies = shared.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return dealt.join(copies, [key, "_part"]).drop("_part", "_parts", "_split")
