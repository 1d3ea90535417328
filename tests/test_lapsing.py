import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dispensary.operators.lapsing import lapsing_customers
from dispensary.sources.tables import tables_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_beats_one_share_for_all(spark, data_dir, folder):
    db = tables_of(spark, os.path.join(data_dir, folder))
    rows = lapsing_customers(db).collect()
    last = max(row.last_bought for row in rows)
    day = F.to_date("purchase_time")
    month_before = db.purchases.where(day.between(last - dt.timedelta(days=59), last - dt.timedelta(days=30)))
    came = {row.customer_id for row in month_before.select("customer_id").distinct().collect()}
    tested = [row for row in rows if row.backtest is not None]
    share = sum(row.customer_id in came for row in tested) / len(tested)
    error = lambda guess: sum((guess(row) - row.bought) ** 2 for row in tested)
    assert error(lambda row: row.backtest) <= 0.9 * error(lambda row: share)
    assert all(0 <= row.chance <= 1 for row in rows)

    # Later purchases must not leak into the backtest.
    cut = F.lit(last - dt.timedelta(days=30))
    final = db.purchases.where(day == F.lit(last)).limit(1)
    without = db.replace(purchases=db.purchases.where(day <= cut).unionByName(final))
    assert {r.customer_id: r.backtest for r in lapsing_customers(without).collect() if r.backtest is not None} == {r.customer_id: r.backtest for r in tested}
