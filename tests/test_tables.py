"""Typed table scans: declared schemas are enforced, also when a folder is rewritten."""

import os
import tempfile

import pytest

from dispensary.sources.tables import SchemaMismatch, load_table


def test_drifted_table_fails(spark):
    root = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([("a",)], "admin_name string").write.parquet(os.path.join(root, "admins.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, root, "admins")


def test_rewritten_table_is_checked_again(spark):
    root = tempfile.mkdtemp(prefix="rewrite-")
    path = os.path.join(root, "admins.parquet")
    spark.createDataFrame([("root",)], "admin_username string").write.parquet(path)
    assert load_table(spark, root, "admins").count() == 1
    assert load_table(spark, root, "admins").count() == 1
    spark.createDataFrame([(1,)], "admin_username bigint").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, root, "admins")
