"""Serve purchase lines from the stock that is left: suppliers for open lines, and substitutes for refused ones."""

from __future__ import annotations

import datetime as dt
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.functions.parts import dealt, tasks_for
from dispensary.functions.replay import Fold, replay
from dispensary.operators.changes import Change, apply_and_write
from dispensary.operators.orders import SESSION_KEY, invoiced_keys
from dispensary.operators.stock import PAIR, allocation
from dispensary.sources.tables import Tables, tables_of


class FullestShelf(Fold):
    """One medicine's stock rows, the fullest on top; each line takes its quantity from there."""

    def __init__(self):
        self.shelves, self.opened = [], False

    def take(self, row: dict) -> list[dict]:
        if row["purchase_id"] is None:
            self.shelves.append((-row["quantity"], row["supplier_id"]))
            return []
        if not self.opened:
            heapify(self.shelves)
            self.opened = True
        if not self.shelves or -self.shelves[0][0] < row["quantity"]:
            return []
        held, supplier = self.shelves[0]
        heapreplace(self.shelves, (held + row["quantity"], supplier))
        return [{"purchase_id": row["purchase_id"], "medicine_id": row["medicine_id"], "supplier_id": supplier, "stock_left": -held - row["quantity"]}]


def assign_suppliers_change(db: Tables) -> Change:
    """Stock only shrinks, so a line that wants more than any supplier holds at first is never served and stays out of the replay."""
    tasks = tasks_for(db.purchases.count())
    stocks = stable(allocation(db)[1])
    lines = (
        dealt(db.purchases.where(F.col("supplier_id").isNull()), tasks, *SESSION_KEY)
        .join(invoiced_keys(db, tasks), SESSION_KEY, "left_anti")
        .join(db.medicines.select("medicine_id"), "medicine_id", "left_semi")
        .select("purchase_id", "medicine_id", F.col("purchased_quantity").cast("bigint").alias("quantity"))
    )
    fullest = stocks.groupBy("medicine_id").agg(F.max("stock_quantity").alias("_most"))
    servable = lines.join(fullest, "medicine_id").where("quantity <= _most").drop("_most")
    shelves = stocks.join(servable, "medicine_id", "left_semi").select(*PAIR, F.col("stock_quantity").cast("bigint").alias("quantity"))
    served = stable(
        replay(
            shelves.unionByName(servable, allowMissingColumns=True), "medicine_id", ["purchase_id"], FullestShelf,
            "purchase_id long, medicine_id long, supplier_id long, stock_left long",
        )
    )
    chosen = dealt(served.select("purchase_id", "supplier_id", "stock_left"), tasks, "purchase_id")
    result = dealt(lines.select("purchase_id"), tasks, "purchase_id").join(chosen, "purchase_id", "left")
    purchases = (
        dealt(db.purchases, tasks, "purchase_id")
        .join(chosen.withColumnRenamed("supplier_id", "_chosen"), "purchase_id", "left")
        .withColumn("supplier_id", F.coalesce("supplier_id", "_chosen"))
        .select(*db.purchases.columns)
    )
    left = served.groupBy(*PAIR).agg(F.min("stock_left").cast("int").alias("_left"))
    after = stocks.join(left, PAIR, "left").select(*PAIR, F.coalesce("_left", "stock_quantity").alias("stock_quantity"))
    return Change(result, {"purchases": purchases, "stocks": after})


def assign_suppliers(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Choose for every cart line without a supplier the one that holds most, and write the lines and the stock left.

    Lines come in order of their ids, after all stored lines have taken their stock. ``stock_left`` is what the supplier
    holds right after the line; both are null if no supplier holds enough for the whole line.
    """
    return apply_and_write(assign_suppliers_change, db, root)


#: What labels name beside the ingredients.
NO_INGREDIENTS = ["", "excipients q.s."]


def ingredients(composition: Column) -> Column:
    """The ingredients with their strengths, in a fixed order and spelling."""
    parts = F.transform(F.split(composition, ","), lambda part: F.lower(F.trim(F.regexp_replace(part, " +", " "))))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda part: ~part.isin(NO_INGREDIENTS))))


def substitute_offers(
    db: "Tables | SparkSession", root: str | None = None, *, as_of: "dt.date | str" = dt.date(2025, 12, 31)
) -> DataFrame:
    """For every line that the whole stock could not serve, the cheapest medicine with the same ingredients that can.

    A substitute has the same type, expires after ``as_of`` and has enough stock left for the line. ``extra_cost``
    is negative where it is cheaper. Both are null without a substitute.
    """
    db = tables_of(db, root)
    decisions, closing = allocation(db)
    medicines = db.medicines.select(
        "medicine_id", "medicine_price", "medicine_expiry_date", F.struct("medicine_type", ingredients(F.col("medicine_composition")).alias("parts")).alias("kind")
    )
    refused = decisions.where("reason = 'insufficient_total_stock'").select("purchase_id")
    asked = db.purchases.select("purchase_id", "medicine_id", F.col("purchased_quantity").alias("quantity"))
    tasks = tasks_for(db.purchases.count())
    lines = stable(
        dealt(asked, tasks, "purchase_id")
        .join(dealt(refused, tasks, "purchase_id"), "purchase_id", "left_semi")
        .join(medicines.drop("medicine_expiry_date"), "medicine_id", "left")
    )
    # Of each kind only medicines with more stock than all cheaper ones are ever offered: each serves the quantities
    # between theirs and its own. The line's own medicine has too little left to be among them.
    held = closing.groupBy("medicine_id").agg(F.sum("stock_quantity").alias("stock"))
    cheaper = Window.partitionBy("kind").orderBy("medicine_price", "medicine_id").rowsBetween(Window.unboundedPreceding, -1)
    offers = (
        medicines.where((F.col("medicine_expiry_date") > F.lit(as_of).cast("date")) & (F.size("kind.parts") > 0))
        .join(held, "medicine_id")
        .withColumn("_covered", F.coalesce(F.max("stock").over(cheaper), F.lit(0)))
        .where("stock > _covered")
        .select("kind", F.col("medicine_id").alias("substitute_id"), F.col("medicine_price").alias("_price"), "stock", "_covered")
    )
    wanted = lines.select("kind", "quantity").distinct()
    found = wanted.join(offers, "kind").where("quantity > _covered and quantity <= stock").drop("stock", "_covered")
    extra = (F.col("quantity") * (F.col("_price") - F.col("medicine_price"))).cast("decimal(21,2)")
    return lines.join(found, ["kind", "quantity"], "left").select("purchase_id", "medicine_id", "substitute_id", extra.alias("extra_cost"))


SUBSTITUTE_OFFERS_SQL = """
WITH kinds AS (
  SELECT medicine_id, medicine_price, medicine_expiry_date, medicine_type,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(medicine_composition, ','), lambda x: lower(trim(regexp_replace(x, ' +', ' ', 'g')))),
           lambda x: x NOT IN ('', 'excipients q.s.')))) AS parts
  FROM medicines)
SELECT p.purchase_id, p.medicine_id, o.medicine_id AS substitute_id,
       (p.purchased_quantity * (o.medicine_price - k.medicine_price))::DECIMAL(21,2) AS extra_cost
FROM purchases p JOIN decisions d USING (purchase_id) LEFT JOIN kinds k USING (medicine_id)
LEFT JOIN LATERAL (
  SELECT s.medicine_id, s.medicine_price
  FROM kinds s JOIN (SELECT medicine_id, SUM(stock_quantity) AS stock FROM closing GROUP BY 1) c USING (medicine_id)
  WHERE s.medicine_id <> k.medicine_id AND s.medicine_type = k.medicine_type AND s.parts = k.parts AND len(s.parts) > 0
    AND s.medicine_expiry_date > DATE '2025-12-31' AND c.stock >= p.purchased_quantity
  ORDER BY s.medicine_price, s.medicine_id LIMIT 1) o ON true
WHERE d.reason = 'insufficient_total_stock'
"""
