"""Customers billed twice, for repeated purchase lines or repeated invoices, and what they are owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.operators.billing import AMOUNT, BALANCE, invoice_facts, invoice_owners, run_balances
from dispensary.operators.changes import Change, apply_and_write
from dispensary.operators.orders import SESSION_KEY, session_totals
from dispensary.sources.tables import Tables

#: Lines that agree in all of these were entered more than once.
LINE = ["customer_id", "purchase_time", "medicine_id", "supplier_id", "purchased_quantity", "total_amt"]


def repeated_lines(purchases: DataFrame) -> DataFrame:
    """All lines that repeat one with a smaller id. Missing values are equal to each other.

    Only the first id of each repeated line travels back to the lines, so many copies of one line never meet in one task.
    """
    firsts = purchases.groupBy(*LINE).agg(F.min("purchase_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    firsts = firsts.select("_first", *[F.col(c).alias(f"_{c}") for c in LINE])
    same = F.col("purchase_id") > F.col("_first")
    for c in LINE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return purchases.join(firsts, same, "left_semi")


def correct_double_billing_change(db: Tables) -> Change:
    dropped = stable(repeated_lines(db.purchases))
    purchases = db.purchases.join(dropped.select("purchase_id"), "purchase_id", "left_anti")
    firsts = db.invoices.where("purchase_session_id is not null").groupBy("purchase_session_id").agg(F.min("invoice_no").alias("_first"), F.count("*").alias("_n"))
    again = (
        db.invoices.join(firsts.where("_n > 1"), "purchase_session_id").where("invoice_no > _first")
        .select("invoice_no", "purchase_session_id", F.lit(True).alias("_again"))
    )
    again = stable(again)

    sessions = db.purchase_sessions.where("customer_id is not null").select("purchase_session_id", *SESSION_KEY)
    invoiced = sessions.join(db.invoices, "purchase_session_id", "left_semi").select(*SESSION_KEY).distinct()
    lines = dropped.join(invoiced, SESSION_KEY, "left_semi").groupBy("customer_id").agg(F.count("*").alias("dropped_lines"))
    invoices = again.join(sessions, "purchase_session_id").groupBy("customer_id").agg(F.count("*").alias("repeated_invoices"))
    affected = stable(lines.join(invoices, "customer_id", "full"))

    # A repeated line leaves its first copy behind, so taking its amount off again gives each session the sum of the lines kept.
    off = dropped.withColumn("total_amt", -F.col("total_amt"))
    kept = db.replace(purchases=db.purchases.unionByName(off))
    facts = invoice_facts(kept).join(again.select("invoice_no", "_again"), "invoice_no", "left")
    facts = stable(facts.select("invoice_no", *SESSION_KEY, "amount", "discount", "paid", "opening", "_again"))
    # Balances as billed are needed for the affected customers only.
    owners = invoice_owners(db)
    twice = dropped.where("customer_id is not null and purchase_time is not null").groupBy(*SESSION_KEY).agg(F.sum("total_amt").alias("_twice"))
    billed = facts.join(affected.select("customer_id"), "customer_id", "left_semi").join(twice, SESSION_KEY, "left")
    billed = run_balances(billed.withColumn("amount", (F.col("amount") + F.coalesce("_twice", F.lit(0))).cast(AMOUNT)), owners=owners)
    for c in ("amount", "discount"):
        facts = facts.withColumn(c, F.when(F.col("_again"), F.lit(0)).otherwise(F.col(c)).cast(dict(facts.dtypes)[c]))
    corrected = stable(run_balances(facts.drop("_again"), owners=owners))
    closing = lambda rows, name: rows.groupBy("customer_id").agg(F.max_by(F.struct("curr_balance"), "invoice_no").alias(name))
    after = closing(corrected, "_after")
    result = affected.join(closing(billed, "_before"), "customer_id", "left").join(after, "customer_id", "left").select(
        "customer_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("dropped_lines", "repeated_invoices")],
        F.col("_before.curr_balance").alias("billed_balance"),
        F.col("_after.curr_balance").alias("correct_balance"),
        (F.col("_before.curr_balance") - F.col("_after.curr_balance")).cast(BALANCE).alias("refund"),
    )

    balance = F.when(F.col("_after").isNull(), F.col("customer_balance_amt")).otherwise(F.col("_after.curr_balance")).cast(BALANCE)
    accounts = db.customer_accounts.join(after, "customer_id", "left").withColumn("balance", balance)
    accounts = accounts.withColumn("customer_balance_amt", F.col("balance").try_cast("decimal(10,2)"))
    figures = corrected.select("invoice_no", "amount", "prev_balance", "total_amt_to_pay", "net_total", "curr_balance")
    repeated = db.invoices.join(again.select("invoice_no", "_again"), "invoice_no", "left").withColumn(
        "discount", F.when(F.col("_again"), F.lit(0)).otherwise(F.col("discount")).cast("decimal(10,2)")
    )
    tables = {
        "purchases": purchases,
        "purchase_sessions": session_totals(kept).select("purchase_session_id", *SESSION_KEY, "actual_amt_to_pay"),
        "invoices": repeated.drop("_again").join(figures, "invoice_no", "left"),
        "customer_accounts": accounts.select(*db.customer_accounts.columns, "balance"),
    }
    return Change(result, tables)


def correct_double_billing(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Find who was billed twice and what is due back, and write the corrected lines, sessions, invoices and balances."""
    return apply_and_write(correct_double_billing_change, db, root)


DOUBLE_BILLING_SQL = """
WITH RECURSIVE ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, purchase_time, medicine_id, supplier_id, purchased_quantity, total_amt ORDER BY purchase_id) AS copy
  FROM purchases),
billing AS (
  SELECT i.*, s.customer_id, s.purchase_time,
         ROW_NUMBER() OVER (PARTITION BY i.purchase_session_id ORDER BY invoice_no) > 1 AS again
  FROM invoices i JOIN purchase_sessions s USING (purchase_session_id) WHERE s.customer_id IS NOT NULL),
facts AS (
  SELECT v.way, b.customer_id, ROW_NUMBER() OVER (PARTITION BY v.way, b.customer_id ORDER BY invoice_no) AS k,
         CASE WHEN v.way = 'right' AND again THEN 0
              ELSE (SELECT SUM(total_amt) FROM ranked r WHERE r.customer_id = b.customer_id AND r.purchase_time = b.purchase_time
                    AND (v.way = 'billed' OR copy = 1)) END
         - CASE WHEN v.way = 'right' AND again THEN 0 ELSE discount END
         - CASE WHEN payment_id IS NULL THEN 0 ELSE (SELECT payment_amt FROM payments y WHERE y.payment_id = b.payment_id) END AS delta
  FROM billing b, (VALUES ('billed'), ('right')) v(way)),
walk AS (
  SELECT way, customer_id, k, (delta + COALESCE((SELECT customer_balance_amt FROM customer_accounts c WHERE c.customer_id = f.customer_id), 0))::DECIMAL(18,2) AS balance
  FROM facts f WHERE k = 1
  UNION ALL
  SELECT f.way, f.customer_id, f.k, (f.delta + COALESCE(w.balance, 0))::DECIMAL(18,2)
  FROM walk w JOIN facts f ON f.way = w.way AND f.customer_id = w.customer_id AND f.k = w.k + 1),
closing AS (
  SELECT customer_id, way, balance FROM walk QUALIFY ROW_NUMBER() OVER (PARTITION BY way, customer_id ORDER BY k DESC) = 1),
doubled AS (
  SELECT customer_id, SUM(lines) AS dropped_lines, SUM(invoices) AS repeated_invoices FROM (
    SELECT customer_id, 1 AS lines, 0 AS invoices FROM ranked r
    WHERE copy > 1 AND EXISTS (SELECT 1 FROM billing b WHERE b.customer_id = r.customer_id AND b.purchase_time = r.purchase_time)
    UNION ALL SELECT customer_id, 0, 1 FROM billing WHERE again) GROUP BY customer_id)
SELECT d.customer_id, dropped_lines::BIGINT AS dropped_lines, repeated_invoices::BIGINT AS repeated_invoices,
       b.balance AS billed_balance, c.balance AS correct_balance, (b.balance - c.balance)::DECIMAL(18,2) AS refund
FROM doubled d JOIN closing b ON b.customer_id = d.customer_id AND b.way = 'billed'
               JOIN closing c ON c.customer_id = d.customer_id AND c.way = 'right'
"""
