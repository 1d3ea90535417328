import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dispensary.sources.tables import load_table
from dispensary.streaming import sessions


def _split(df, folder, name, parts, order):
    """Write a table as ``parts`` files in ``order`` (file names sort in that order)."""
    from pyspark.sql import Window

    staging = tempfile.mkdtemp(prefix="stream-stage-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        stage = os.path.join(staging, f"{name}{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(stage)
        produced = [f for f in os.listdir(stage) if f.endswith(".parquet")]
        os.rename(os.path.join(stage, produced[0]), os.path.join(folder, f"{name}{i:03d}.parquet"))


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def split_source(spark, sf):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _split(load_table(spark, sf, "purchases"), folder, "purchases", 3, "purchase_id")
    _split(load_table(spark, sf, "activity_log"), folder, "activity_log", 3, "log_id")
    return folder


def test_session_totals_stream_equals_batch_across_restart(spark, sf, split_source):
    run = tempfile.mkdtemp(prefix="stream-run-")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    dropped = sessions.session_totals_stream(spark, split_source, out, ckpt, files_per_batch=1)
    again = sessions.session_totals_stream(spark, split_source, out, ckpt, files_per_batch=1)
    assert dropped == 0 and again == 0
    got = _rows(sessions.read_session_totals(spark, out), ["customer_id", "purchase_time", "amount", "line_count"])
    want = _rows(sessions.session_totals_batch(spark, sf), ["customer_id", "purchase_time", "amount", "line_count"])
    assert got == want


def test_late_lines_are_counted_exactly(spark, tmp_path):
    from dispensary.sources.tables import SCHEMAS

    # Lines made up for the test: days of purchase in order of purchase_id, in files that come in that order.
    files, largest, late = [[1, 40, 8, 10], [9, 41, 10, 11], [70, 39, 38, None]], 0, []
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    os.mkdir(source)
    number = 0
    for n, days in enumerate(files):
        rows = []
        for day in days:
            number += 1
            time = None if day is None else dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
            rows.append((number, time, 1, 1, None, 1, None))
            if day is not None:
                late += [number] if day < largest - 31 else []
                largest = max(largest, day)
        _split(spark.createDataFrame(rows, SCHEMAS["purchases"]), source, f"purchases{n}", 1, "purchase_id")
        dropped = sessions.session_totals_stream(spark, source, out, checkpoint)
        assert dropped == len(late)
    assert late
    assert sorted(r.purchase_id for r in spark.read.parquet(f"{out}/late").collect()) == late
    assert sum(r.line_count for r in sessions.read_session_totals(spark, out).collect()) == number - 1 - len(late)
