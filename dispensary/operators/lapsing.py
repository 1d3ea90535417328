"""Each customer's chance to buy again within thirty days.

Customers who bought as recently and as often as each other form a class. A class's chance is the share
that bought in the thirty days after an earlier date, over several such dates, drawn towards the share of all
customers where the class is small.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.sources.tables import Tables, tables_of

#: Days that a chance covers; how many such spans are learned from; and what the share of all customers weighs.
SPAN, SPANS, PRIOR = 30, 6, 20.0
#: A class is bounded by these days since the last purchase, and these purchase days in the last half year.
RECENCY, FREQUENCY, HALF_YEAR = [7, 15, 30, 60, 90, 180, 365], [1, 2, 3, 4, 6, 9, 13, 20, 40], 180


def _class(value: Column, bounds: list[int]) -> Column:
    return reduce(lambda n, bound: n + (value > bound).cast("int"), bounds, F.lit(0))


def standing(days: DataFrame, until: dt.date) -> DataFrame:
    """Every customer who bought by ``until``: their class then, and whether they bought in the span after it."""
    end, by_then = F.lit(until), F.col("day") <= F.lit(until)
    since = F.date_diff(end, F.max(F.when(by_then, F.col("day"))))
    often = F.count_if(by_then & (F.col("day") > F.date_sub(end, HALF_YEAR)))
    returned = F.coalesce(F.max(~by_then & (F.col("day") <= F.date_add(end, SPAN))), F.lit(False))
    found = days.groupBy("customer_id").agg(since.alias("since"), often.alias("often"), returned.alias("returned"))
    return found.where("since is not null").select(
        "customer_id", _class(F.col("since"), RECENCY).alias("recency"), _class(F.col("often"), FREQUENCY).alias("frequency"), "returned"
    )


def chances(days: DataFrame, until: dt.date) -> DataFrame:
    """customer_id and chance to buy in the span after ``until``, from purchase days up to ``until`` only."""
    known = days.where(F.col("day") <= F.lit(until))
    starts = [until - dt.timedelta(days=SPAN * n) for n in range(1, SPANS + 1)]
    seen = reduce(DataFrame.unionByName, [standing(known, start) for start in starts])
    came = F.sum(F.col("returned").cast("double"))
    overall = F.coalesce(seen.select(F.avg(F.col("returned").cast("double"))).scalar(), F.lit(0.5))
    # At most as many rows as there are classes.
    classes = seen.groupBy("recency", "frequency").agg(came.alias("_came"), F.count("*").alias("_seen"))
    found = standing(known, until).join(F.broadcast(classes), ["recency", "frequency"], "left").fillna(0, ["_came", "_seen"])
    return found.select("customer_id", ((F.col("_came") + PRIOR * overall) / (F.col("_seen") + PRIOR)).alias("chance"))


def lapsing_customers(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Each customer's last purchase day and chance to buy in the next thirty days.

    ``backtest`` is the same estimate made thirty days before the latest purchase of all, from what was known
    then, to compare with ``bought``. It is null for customers who came later.
    """
    db = tables_of(db, root)
    days = stable(
        db.purchases.where(F.col("purchase_time").isNotNull())
        .select("customer_id", F.to_date("purchase_time").alias("day"))
        .distinct()
        .join(db.customer_accounts.select("customer_id"), "customer_id", "left_semi")
    )
    last = days.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    tested = last - dt.timedelta(days=SPAN)
    now = days.groupBy("customer_id").agg(F.max("day").alias("last_bought"))
    return (
        now.join(chances(days, tested).withColumnRenamed("chance", "backtest"), "customer_id", "left")
        .join(chances(days, last), "customer_id")
        .select("customer_id", "last_bought", (F.col("last_bought") > F.lit(tested)).alias("bought"), "backtest", "chance")
    )
