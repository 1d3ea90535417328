"""Bulk-load photo files: only images, at most five mebibytes each.

Files are read with Spark's ``binaryFile`` source; the type comes from the
file extension, as an upload form would report it, and the size check is a
filter on the length column, so oversized files are never decoded further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.operators.catalog import MAX_IMAGE_BYTES

# Image types by file extension.
IMAGE_TYPES = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "webp": "image/webp",
    "bmp": "image/bmp",
}


def read_images(spark: SparkSession, path: str, *, max_bytes: int = MAX_IMAGE_BYTES) -> DataFrame:
    """path, file name, mime type, size and content of every accepted image file under ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    extension = F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1))
    mime = F.coalesce(*[F.when(extension == ext, F.lit(kind)) for ext, kind in IMAGE_TYPES.items()])
    return (
        files.where(F.col("length") <= max_bytes)
        .withColumn("mime", mime)
        .where(F.col("mime").isNotNull())
        .select(
            "path",
            F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
            "mime",
            F.col("length").alias("size_bytes"),
            "content",
        )
    )
