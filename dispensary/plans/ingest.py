"""Load the twelve tables with their declared schemas, quarantine bad rows, write clean copies.

A row is quarantined when it breaks a column rule (the same rules as
:func:`dispensary.operators.checks.check_domains`) or its first column is
NULL. Exact repeats of request-log rows are kept once; the other tables
promise unique rows, so they are not de-duplicated (which would cost a full
shuffle of the largest tables). Values are written unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.operators.checks import DOMAIN_TABLES, broken_rules
from dispensary.sources.tables import TABLE_NAMES, Tables, load_table, tables_of
from dispensary.functions.storage import run_folder

SUMMARY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
    ]
)


def quarantine_reasons(name: str, df: DataFrame):
    reasons = broken_rules(name, df) if name in DOMAIN_TABLES else F.array().cast("array<string>")
    first = df.columns[0]
    return F.array_compact(
        F.array_union(reasons, F.array(F.when(F.col(first).isNull(), F.lit("id_missing"))))
    )


def ingest_snapshot_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write clean tables to ``out/clean`` and quarantined rows with reasons to ``out/quarantine``."""
    summary = []
    for name in TABLE_NAMES:
        stored = load_table(spark, root, name)
        distinct = stored.dropDuplicates() if name == "activity_log" else stored
        tagged = distinct.withColumn("_reasons", quarantine_reasons(name, distinct))
        clean_path = os.path.join(out, "clean", f"{name}.parquet")
        bad_path = os.path.join(out, "quarantine", f"{name}.parquet")
        tagged.where(F.size("_reasons") == 0).drop("_reasons").write.mode("errorifexists").parquet(clean_path)
        tagged.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons").write.mode(
            "errorifexists"
        ).parquet(bad_path)
        summary.append(
            (
                name,
                stored.count(),
                spark.read.parquet(clean_path).count(),
                spark.read.parquet(bad_path).count(),
            )
        )
    return spark.createDataFrame(summary, SUMMARY)


def ingest_snapshot(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Ingest a table folder into a fresh run folder and return the load summary."""
    db = tables_of(db, root)
    return ingest_snapshot_to(db.spark, db.root, run_folder(db.spark, "ingest_snapshot"))
