"""Session totals kept current while purchase lines arrive as a stream.

Each batch writes what it adds to each session key ``(customer_id, purchase_time)``; the
current totals are the sums of these parts. A line is late when its time lies more than
the delay before the largest time of the lines with smaller ids. Late lines do not count
but are written to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.ids import stable
from dispensary.operators.orders import SESSION_KEY
from dispensary.sources.tables import Tables, tables_of
from dispensary.functions.storage import run_folder
from dispensary.streaming.common import before_batch, read_batches, run_available, table_stream, write_batch

SESSION_DELAY = "31 days"

TOTALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("purchase_time", T.TimestampType()),
        T.StructField("amount", T.DecimalType(20, 2)),
        T.StructField("line_count", T.LongType()),
    ]
)


PROGRESS = "lines long, late long, largest timestamp"


def _totals(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(F.sum("total_amt").alias("amount"), F.count("*").alias("line_count"))
    )


def session_totals_batch(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """The totals the stream converges to: sums over all lines per session key."""
    return _totals(tables_of(db, root).purchases)


def with_largest_before(lines: DataFrame, seen: object) -> DataFrame:
    """Add ``_largest``: the largest purchase_time of all lines with smaller ids, or ``seen`` if that is larger.

    Lines are sorted into partitions by id; of each partition only its largest time meets the others.
    """
    parts = stable(lines.orderBy("purchase_id").withColumn("_part", F.spark_partition_id()))
    tops = parts.groupBy("_part").agg(F.max("purchase_time").alias("_top"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("_part", F.max("_top").over(earlier(Window.orderBy("_part"))).alias("_top"))
    within = F.max("purchase_time").over(earlier(Window.partitionBy("_part").orderBy("purchase_id")))
    largest = F.greatest(within, "_top", F.lit(seen).cast("timestamp"))
    return parts.join(F.broadcast(tops), "_part").withColumn("_largest", largest).drop("_part", "_top")


def session_totals_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, *, delay: str = SESSION_DELAY, files_per_batch: int | None = None
) -> int:
    """Add up everything available; returns the number of late lines so far."""
    progress = f"{out}/progress"

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = before_batch(spark, progress, PROGRESS, batch_id).agg(F.max("largest")).first()[0]
        late = F.coalesce(F.col("purchase_time") < F.col("_largest") - F.expr(f"INTERVAL {delay}"), F.lit(False))
        lines = stable(with_largest_before(batch, seen).withColumn("_late", late))
        write_batch(_totals(lines.where("not _late")), f"{out}/totals", batch_id)
        write_batch(lines.where("_late").drop("_late", "_largest"), f"{out}/late", batch_id)
        counts = lines.agg(F.count("*").alias("lines"), F.count_if("_late").alias("late"), F.max("purchase_time").alias("largest"))
        write_batch(counts, progress, batch_id)

    run_available(table_stream(spark, source, "purchases", files_per_batch).writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, progress, PROGRESS).agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0]


def read_session_totals(spark: SparkSession, out: str) -> DataFrame:
    """The sums of what all batches added to each session key."""
    parts = read_batches(spark, f"{out}/totals", TOTALS).groupBy(*SESSION_KEY)
    return parts.agg(F.sum("amount").cast("decimal(20,2)").alias("amount"), F.sum("line_count").alias("line_count"))


def stream_session_totals(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Run the session-total stream over a table folder into a fresh run folder and read the result."""
    spark = db if isinstance(db, SparkSession) else db.spark
    folder = root if root is not None else db.root
    run = run_folder(spark, "stream_session_totals")
    session_totals_stream(spark, folder, f"{run}/out", f"{run}/checkpoint")
    return read_session_totals(spark, f"{run}/out")
