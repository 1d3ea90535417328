"""Shared pieces of the change operators.

A change operator turns decoded requests into a per-request outcome plus new
versions of the tables it touches. Requests apply in ``seq`` (log id) order;
where a request's fate depends on earlier ones, the dependency is expressed
with per-key windows ("first accepted request on this key wins", running
sums) rather than a row-at-a-time loop.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.functions.storage import run_folder
from dispensary.sources.tables import SCHEMAS, Tables, tables_of


class Change(NamedTuple):
    """Per-request outcome and the new versions of the changed tables."""

    result: DataFrame
    tables: dict[str, DataFrame]


def write_change(change: Change, out: str) -> DataFrame:
    """Write the outcomes and the new table versions to ``out``; returns the outcomes as written.

    Computed figures that a table has no column for, such as session amounts and invoice
    balances, go to ``<table>_figures.parquet`` under the table's key.
    """
    frames = {"_outcomes": change.result}
    for name, df in change.tables.items():
        declared = SCHEMAS[name].fieldNames()
        frames[f"{name}.parquet"] = df.select(*declared)
        if figures := [c for c in df.columns if c not in declared]:
            frames[f"{name}_figures.parquet"] = df.select(declared[0], *figures)
    # The writes are independent jobs, so small ones need not wait for each other.
    with ThreadPoolExecutor(len(frames)) as pool:
        list(pool.map(lambda item: item[1].write.parquet(os.path.join(out, item[0])), frames.items()))
    return change.result.sparkSession.read.schema(change.result.schema).parquet(os.path.join(out, "_outcomes"))


def apply_and_write(change: Callable[[Tables], Change], db: Tables | SparkSession, root: str | None = None) -> DataFrame:
    """Apply one kind of request to the tables and write the result to a fresh run folder; returns the outcomes."""
    db = tables_of(db, root)
    return write_change(change(db), run_folder(db.spark, change.__name__.removesuffix("_change")))


def outcome(*rules: tuple[Column, str], ok: str = "ok") -> Column:
    """The first failing rule's reason, else ``ok``."""
    expr = None
    for broken, reason in rules:
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr.otherwise(F.lit(ok)) if expr is not None else F.lit(ok)


def first_in_key(keys: list[str], order: str = "seq") -> Column:
    """True on the earliest row of each key among the rows it is applied to."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1


def running_sum(value: str, keys: list[str], order: str = "seq") -> Column:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def second_of(ts: str = "ts") -> Column:
    """Request time truncated to the second, the purchase-session clock."""
    return F.date_trunc("second", F.col(ts))


def decide_in_rounds(
    candidates: DataFrame,
    stored: DataFrame,
    entity: str,
    tracked: list[str],
    keys: dict[str, tuple[Callable[[dict[str, Column]], Column], list[str]]],
) -> DataFrame:
    """Decide edits that must keep keys unique across entities, in request order.

    ``candidates`` has seq, ``entity`` and ``new_<col>`` for every tracked
    column (NULL keeps the current value). ``stored`` has the entity and the
    tracked columns. ``keys`` maps each unique key to a function deriving it
    from tracked values and the columns it is made of. A request is rejected
    when a key it sets (one of its columns is given) is held by another
    entity at that moment.

    Requests are decided in rounds. A request's outcome depends only on the
    keys other entities hold, so it is ready when no earlier undecided request
    of another entity shares a key with it (a key it would take or a key its
    entity holds now); a request that sets only part of a multi-column key
    also waits for its own entity's earlier requests. All ready requests are
    decided together against the current values, kept as an overlay of the
    entities changed so far. Each round decides at least the earliest
    request. Returns seq, accepted and the ``after_<col>`` values.
    """
    from dispensary.functions.ids import stable

    spark = candidates.sparkSession
    schema = stored.select(entity, *tracked).schema
    overlay = spark.createDataFrame([], schema)
    pending = stable(candidates)
    decided = []
    partial = F.lit(False)
    for _, sources in keys.values():
        some = F.lit(False)
        every = F.lit(True)
        for t in sources:
            some = some | F.col(f"new_{t}").isNotNull()
            every = every & F.col(f"new_{t}").isNotNull()
        partial = partial | (some & ~every)
    while pending.limit(1).count() > 0:
        current = stored.select(entity, *tracked).join(overlay.select(entity), entity, "left_anti").unionByName(overlay)
        cur = current.select(entity, *[F.col(t).alias(f"cur_{t}") for t in tracked])
        rows = pending.join(cur, entity, "left")
        after = {t: F.coalesce(F.col(f"new_{t}"), F.col(f"cur_{t}")) for t in tracked}
        before = {t: F.col(f"cur_{t}") for t in tracked}
        rows = rows.select(
            "*",
            *[fn(after).alias(f"key_{k}") for k, (fn, _) in keys.items()],
            *[fn(before).alias(f"held_{k}") for k, (fn, _) in keys.items()],
            partial.alias("_partial"),
        )
        tokens = []
        for k in keys:
            tokens.append(F.concat(F.lit(f"{k}:"), F.col(f"key_{k}")))
            tokens.append(F.concat(F.lit(f"{k}:"), F.col(f"held_{k}")))
        touched = rows.select(
            "seq", entity, F.explode(F.array_distinct(F.array_compact(F.array(*tokens)))).alias("_token")
        )
        # The two earliest entities on each token: a request is blocked by an earlier one of another entity.
        per_entity = touched.groupBy("_token", entity).agg(F.min("seq").alias("_first"))
        ranked = per_entity.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_token").orderBy("_first"))
        ).where(F.col("_rank") <= 2)
        leaders = ranked.groupBy("_token").agg(
            F.min_by(F.struct(F.col(entity).alias("e"), F.col("_first").alias("s")), "_rank").alias("_lead"),
            F.max_by(F.struct(F.col(entity).alias("e"), F.col("_first").alias("s")), "_rank").alias("_next"),
        )
        # From when on another entity's earlier request may matter. An entity goes on touching the values
        # it asked for before, so its later requests wait, too.
        other = F.when(
            F.col("_lead.e").eqNullSafe(F.col(entity)),
            F.when(~F.col("_next.e").eqNullSafe(F.col(entity)), F.col("_next.s")),
        ).otherwise(F.col("_lead.s"))
        waits = (
            per_entity.join(leaders, "_token")
            .select(entity, F.when(other.isNotNull(), F.greatest("_first", other + 1)).alias("_from"))
            .where(F.col("_from").isNotNull())
            .groupBy(entity)
            .agg(F.min("_from").alias("_from"))
        )
        by_other = rows.join(waits, entity).where(F.col("seq") >= F.col("_from")).select("seq")
        own_first = rows.groupBy(entity).agg(F.min("seq").alias("_own_first"))
        by_own = (
            rows.where("_partial").join(own_first, entity).where(F.col("_own_first") < F.col("seq")).select("seq")
        )
        blocked = by_other.unionByName(by_own).distinct()
        ready = stable(rows.join(blocked, "seq", "left_anti"))
        clashes = None
        for k, (fn, sources) in keys.items():
            holders = current.select(F.col(entity).alias("_holder"), fn({t: F.col(t) for t in tracked}).alias("_held"))
            sets_key = F.lit(False)
            for t in sources:
                sets_key = sets_key | F.col(f"new_{t}").isNotNull()
            hit = (
                ready.where(F.col(f"key_{k}").isNotNull() & sets_key)
                .join(holders, F.col(f"key_{k}") == F.col("_held"), "inner")
                .where(~F.col("_holder").eqNullSafe(F.col(entity)))
                .select("seq")
            )
            clashes = hit if clashes is None else clashes.unionByName(hit)
        clashes = clashes.distinct().withColumn("_clash", F.lit(True))
        marked = ready.join(clashes, "seq", "left").withColumn("accepted", F.col("_clash").isNull())
        # Values after each request: its own fields, else the latest accepted earlier value of its
        # entity in this round, else the current value.
        earlier = Window.partitionBy(entity).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        judged = stable(
            marked.select(
                "seq",
                entity,
                "accepted",
                *[
                    F.coalesce(
                        F.col(f"new_{t}"),
                        F.last(F.when(F.col("accepted"), F.col(f"new_{t}")), ignorenulls=True).over(earlier),
                        F.col(f"cur_{t}"),
                    ).alias(f"after_{t}")
                    for t in tracked
                ],
            )
        )
        decided.append(judged)
        accepted = (
            judged.where("accepted")
            .groupBy(entity)
            .agg(*[F.max_by(f"after_{t}", "seq").alias(t) for t in tracked])
        )
        overlay = stable(overlay.join(accepted.select(entity), entity, "left_anti").unionByName(accepted))
        pending = stable(pending.join(judged.select("seq"), "seq", "left_anti"))
    if not decided:
        return spark.createDataFrame(
            [], "seq bigint, accepted boolean, " + ", ".join(f"after_{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != entity)
        )
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out.drop(entity)
