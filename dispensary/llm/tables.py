"""Loading the text tables and naming the columns that an operator reads."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.storage import run_folder

#: Values of the hash by which texts are filtered before they are shuffled.
BUCKETS = 1 << 18


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder and read from there, so that later jobs don't compute them again."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a value with its class, so that workers can read it without this package. Returns what gives it back."""
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(data.value)


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, so that other columns can neither clash nor be read."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def row_key() -> Column:
    """The same for rows with the same doc_id and text only; never null."""
    key, text = F.col("doc_id").cast("long").cast("string"), F.col("text").cast("string")
    return F.md5(F.concat(F.coalesce(key, F.lit("")), F.lit(":"), F.coalesce(text, F.lit(""))))


def bucket(key: str = "doc_id") -> Column:
    kind = "long" if key == "doc_id" else "string"
    return F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(F.col(key).cast(kind)), F.lit(BUCKETS)))


def sharing_buckets(docs: DataFrame, named: DataFrame, how: str = "left_semi", key: str = "doc_id") -> DataFrame:
    """The documents in whose hash bucket some ``key`` of ``named`` falls, or with ``left_anti`` the others.

    Texts that play no part in a join stay out of its shuffle. The filter has at most BUCKETS
    rows at any input size, so it can always be broadcast.
    """
    buckets = named.select(bucket(key).alias("_bucket")).where("_bucket is not null").distinct()
    return docs.withColumn("_bucket", bucket(key)).join(F.broadcast(buckets), "_bucket", how).drop("_bucket")


def with_new_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text, and with its length in n_chars if they have that column."""
    kinds = dict(docs.dtypes)
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(kinds["n_chars"])) if "n_chars" in kinds else changed
