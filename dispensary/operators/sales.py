"""What sales tell: medicines bought together, expired medicines sold, and demand to come."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.functions.parts import dealt, tasks_for
from dispensary.functions.storage import run_folder
from dispensary.operators.catalog import stock_per_medicine
from dispensary.operators.orders import SESSION_KEY, invoiced_keys
from dispensary.sources.tables import Tables, tables_of


def also_bought(db: "Tables | SparkSession", root: str | None = None, *, k: int = 5) -> DataFrame:
    """For every medicine, the ``k`` others that most baskets hold together with it.

    A basket is all lines of one customer and time; a medicine counts once in it. Ties go to
    the smaller id. ``share`` is the part of the medicine's baskets that hold the other one, too.
    """
    db = tables_of(db, root)
    held = (
        db.purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
        .select(*SESSION_KEY, "medicine_id")
        .join(db.medicines.select("medicine_id"), "medicine_id", "left_semi")
        .distinct()
    )
    others = held.withColumnRenamed("medicine_id", "other_medicine_id")
    pairs = (
        held.join(others, SESSION_KEY)
        .where(F.col("medicine_id") != F.col("other_medicine_id"))
        .groupBy("medicine_id", "other_medicine_id")
        .agg(F.count("*").alias("together"))
    )
    baskets = held.groupBy("medicine_id").agg(F.count("*").alias("_baskets"))
    order = Window.partitionBy("medicine_id").orderBy(F.desc("together"), "other_medicine_id")
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(baskets, "medicine_id").select(
        "medicine_id", "rank", "other_medicine_id", "together", (F.col("together") / F.col("_baskets")).alias("share")
    )


ALSO_BOUGHT_SQL = """
WITH held AS (
  SELECT DISTINCT customer_id, purchase_time, medicine_id FROM purchases
  WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL
    AND medicine_id IN (SELECT medicine_id FROM medicines)),
pairs AS (
  SELECT a.medicine_id, b.medicine_id AS other_medicine_id, COUNT(*) AS together
  FROM held a JOIN held b USING (customer_id, purchase_time)
  WHERE a.medicine_id <> b.medicine_id GROUP BY 1, 2)
SELECT medicine_id,
       (ROW_NUMBER() OVER (PARTITION BY medicine_id ORDER BY together DESC, other_medicine_id))::INTEGER AS rank,
       other_medicine_id, together,
       together / (SELECT COUNT(*) FROM held h WHERE h.medicine_id = pairs.medicine_id)::DOUBLE AS share
FROM pairs QUALIFY rank <= 5
"""


def expired_sales(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Customers and the medicines that they were sold, by invoice, after the expiry date.

    On the expiry date itself a medicine was still good. Customers missing from the accounts stay, without a name.
    """
    db = tables_of(db, root)
    medicines = db.medicines.select("medicine_id", "medicine_name", "medicine_expiry_date")
    accounts = db.customer_accounts.select("customer_id", "customer_name", "customer_email", "customer_ph_no")
    sold = (
        db.purchases.select(*SESSION_KEY, "medicine_id", "purchased_quantity")
        .join(medicines, "medicine_id")
        .where(F.col("medicine_expiry_date") < F.to_date("purchase_time"))
        .join(invoiced_keys(db), SESSION_KEY, "left_semi")
        .groupBy("customer_id", "medicine_id", "medicine_name", "medicine_expiry_date")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("purchased_quantity").cast("bigint")).alias("units"),
            F.max("purchase_time").alias("last_sold"),
        )
    )
    return sold.join(accounts, "customer_id", "left").select(
        "customer_id", *medicines.columns, *accounts.columns[1:], "lines", "units", "last_sold"
    )


EXPIRED_SALES_SQL = """
SELECT p.customer_id, m.medicine_id, m.medicine_name, m.medicine_expiry_date,
       c.customer_name, c.customer_email, c.customer_ph_no,
       COUNT(*) AS lines, SUM(p.purchased_quantity)::BIGINT AS units, MAX(p.purchase_time) AS last_sold
FROM purchases p JOIN medicines m USING (medicine_id)
LEFT JOIN customer_accounts c ON c.customer_id = p.customer_id
WHERE m.medicine_expiry_date < p.purchase_time::DATE
  AND EXISTS (SELECT 1 FROM purchase_sessions s JOIN invoices i USING (purchase_session_id)
              WHERE s.customer_id = p.customer_id AND s.purchase_time = p.purchase_time)
GROUP BY ALL
"""


def expired_stock(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Stock rows with units left of medicines that expired before the day of the latest purchase."""
    db = tables_of(db, root)
    today = db.purchases.select(F.to_date(F.max("purchase_time"))).scalar()
    expired = db.medicines.where(F.col("medicine_expiry_date") < today).select("medicine_id")
    return db.stocks.where("stock_quantity > 0").join(expired, "medicine_id", "left_semi")


EXPIRED_STOCK_SQL = """
SELECT s.* FROM stocks s JOIN medicines m USING (medicine_id)
WHERE s.stock_quantity > 0 AND m.medicine_expiry_date < (SELECT MAX(purchase_time)::DATE FROM purchases)
"""


def expired_sales_recall(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Write whom to warn and which stock to pull from the shelves to a fresh run folder; returns whom to warn."""
    db = tables_of(db, root)
    out = run_folder(db.spark, "expired_sales_recall")
    sold = expired_sales(db)
    sold.write.parquet(os.path.join(out, "customers.parquet"))
    expired_stock(db).write.parquet(os.path.join(out, "stocks.parquet"))
    return db.spark.read.schema(sold.schema).parquet(os.path.join(out, "customers.parquet"))


#: Days that a forecast covers, and the latest days whose demand counts as much as the whole history.
HORIZON, RECENT = 30, 180


def restock_forecast(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Each medicine's expected demand for the next thirty days against the stock held.

    The forecast is the mean of two daily rates: over the whole history, and over its latest part.
    ``backtest`` is the same forecast made thirty days before the end, to compare with ``sold``; ``flat``
    is the whole history's rate alone. Medicines without sales get zeros.
    """
    db = tables_of(db, root)
    lines = db.purchases.where(F.col("purchase_time").isNotNull()).select(
        "medicine_id", F.to_date("purchase_time").alias("day"), F.col("purchased_quantity").cast("bigint").alias("units")
    )
    first = lines.agg(F.min("day")).first()[0]
    lines = lines.join(db.medicines.select("medicine_id"), "medicine_id", "left_semi")
    last = lines.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    first, tested = first or last, last - dt.timedelta(days=HORIZON)

    def units(after: dt.date | None, until: dt.date) -> Column:
        inside = F.col("day") <= F.lit(until)
        return F.sum(F.when(inside if after is None else inside & (F.col("day") > F.lit(after)), F.col("units")).otherwise(0))

    def rate(after: dt.date | None, until: dt.date) -> Column:
        days = (until - max(first - dt.timedelta(days=1), after or dt.date.min)).days
        return units(after, until) * HORIZON / F.lit(float(days)) if days > 0 else F.lit(0.0)

    def forecast(until: dt.date) -> Column:
        return (rate(None, until) + rate(until - dt.timedelta(days=RECENT), until)) / 2

    demand = lines.groupBy("medicine_id").agg(
        units(tested, last).alias("sold"),
        rate(None, tested).alias("flat"),
        forecast(tested).alias("backtest"),
        forecast(last).alias("forecast"),
    )
    found = db.medicines.select("medicine_id").join(demand, "medicine_id", "left").join(stock_per_medicine(db.stocks), "medicine_id", "left")
    found = found.withColumnRenamed("total_stock", "stock").fillna(0)
    return found.withColumn("shortfall", F.greatest(F.col("forecast") - F.col("stock"), F.lit(0.0)))


def sales_report(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Units, revenue, buyers and growth per month: in total, by medicine type and by medicine.

    Counts invoiced lines of known medicines, each once. ``growth`` compares a group's revenue with that of the
    calendar month before; it is null if the group sold nothing then.
    """
    db = tables_of(db, root)
    tasks = tasks_for(db.purchases.count())
    lines = (
        db.purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
        .select(*SESSION_KEY, "medicine_id", F.col("purchased_quantity").cast("bigint").alias("units"), "total_amt")
        .join(db.medicines.select("medicine_id", "medicine_type"), "medicine_id")
    )
    sold = dealt(lines, tasks, *SESSION_KEY).join(invoiced_keys(db, tasks), SESSION_KEY, "left_semi")
    sold = dealt(sold.withColumn("month", F.trunc("purchase_time", "month")), tasks, "month", "customer_id")
    # A buyer counts at their first line of the month, of a type and of a medicine, so no list of buyers is kept.
    by_buyer = Window.partitionBy("month", "customer_id").orderBy("medicine_type", "medicine_id")
    first = F.row_number().over(by_buyer) == 1

    def starts(column: str) -> Column:
        return first | ~F.lag(column).over(by_buyer).eqNullSafe(F.col(column))

    levels = {
        "all": (F.lit("all"), first),
        "type": (F.col("medicine_type"), starts("medicine_type")),
        "medicine": (F.col("medicine_id").cast("string"), starts("medicine_id")),
    }
    groups = [F.struct(F.lit(level).alias("level"), item.alias("item"), new.cast("bigint").alias("buyer")) for level, (item, new) in levels.items()]
    report = (
        sold.withColumn("_groups", F.array(*groups))
        .select("month", F.inline("_groups"), "units", "total_amt")
        .groupBy("month", "level", "item")
        .agg(
            F.sum("units").alias("units"),
            F.sum("total_amt").cast("decimal(20,2)").alias("revenue"),
            F.sum("buyer").alias("buyers"),
        )
    )
    by_month = Window.partitionBy("level", "item").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    before = F.when(follows, F.lag("revenue").over(by_month)).cast("double")
    return report.withColumn("growth", F.when(before != 0, F.col("revenue").cast("double") / before - 1))


SALES_REPORT_SQL = """
WITH sold AS (
  SELECT date_trunc('month', p.purchase_time)::DATE AS month, p.*, m.medicine_type
  FROM purchases p JOIN medicines m USING (medicine_id)
  WHERE EXISTS (SELECT 1 FROM purchase_sessions s JOIN invoices i USING (purchase_session_id)
                WHERE s.customer_id = p.customer_id AND s.purchase_time = p.purchase_time)),
grouped AS (
  SELECT month, 'all' AS level, 'all' AS item, purchased_quantity, total_amt, customer_id FROM sold
  UNION ALL SELECT month, 'type', medicine_type, purchased_quantity, total_amt, customer_id FROM sold
  UNION ALL SELECT month, 'medicine', medicine_id::VARCHAR, purchased_quantity, total_amt, customer_id FROM sold),
report AS (
  SELECT month, level, item, SUM(purchased_quantity)::BIGINT AS units, SUM(total_amt)::DECIMAL(20,2) AS revenue,
         COUNT(DISTINCT customer_id) AS buyers
  FROM grouped GROUP BY ALL)
SELECT r.*, CASE WHEN b.revenue <> 0 THEN r.revenue::DOUBLE / b.revenue::DOUBLE - 1 END AS growth
FROM report r LEFT JOIN report b
  ON b.level = r.level AND b.item = r.item AND b.month = r.month - INTERVAL 1 MONTH
"""
