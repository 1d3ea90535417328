"""What customers owe, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.operators.billing import BALANCE_LEDGER_SQL, ledger, run_balances
from dispensary.sources.tables import Tables, tables_of


def receivables_aging(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Each customer's outstanding balance, split over the invoices it stems from.

    Payments settle the oldest debt first, so a balance lies on the newest invoices. What is older than all
    of a customer's invoices stands under invoice 0, without a time. ``age_days`` counts up to the latest invoice of all.
    """
    db = tables_of(db, root)
    charge = F.greatest(F.coalesce(F.col("amount") - F.col("discount"), F.lit(0)), F.lit(0)).cast("decimal(20,2)")
    charges = stable(ledger(db).select("customer_id", "invoice_no", "invoice_time", "curr_balance", charge.alias("charge")))
    last = charges.groupBy("customer_id").agg(
        F.max_by(F.struct("curr_balance"), "invoice_no").alias("_last"), F.sum("charge").alias("charged")
    )
    balance = F.when(F.col("_last").isNull(), F.col("customer_balance_amt")).otherwise(F.col("_last.curr_balance"))
    debts = stable(
        db.customer_accounts.select("customer_id", "customer_balance_amt")
        .join(last, "customer_id", "full")
        .select("customer_id", balance.cast("decimal(18,2)").alias("balance"), F.coalesce("charged", F.lit(0)).alias("charged"))
        .where("balance > 0")
    )
    # The ledger's scan also sums charges up to each invoice, and spreads a customer's long history over tasks.
    nothing = F.lit(0).cast("decimal(10,2)")
    owing = charges.join(debts.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "invoice_no", "invoice_time", "charge", F.col("charge").alias("amount"),
        nothing.alias("discount"), nothing.alias("paid"), nothing.alias("opening"),
    )
    summed = run_balances(owing).withColumnRenamed("curr_balance", "up_to_here").join(debts, "customer_id")
    newer = F.col("charged") - F.col("up_to_here")
    latest = db.invoices.select(F.to_date(F.max("invoice_time"))).scalar()
    on_invoices = summed.select(
        "customer_id",
        "invoice_no",
        "invoice_time",
        F.least("charge", F.col("balance") - newer).cast("decimal(18,2)").alias("open_amt"),
        F.date_diff(latest, F.to_date("invoice_time")).alias("age_days"),
    )
    older = debts.select(
        "customer_id",
        F.lit(0).cast("bigint").alias("invoice_no"),
        F.lit(None).cast("timestamp").alias("invoice_time"),
        (F.col("balance") - F.col("charged")).cast("decimal(18,2)").alias("open_amt"),
        F.lit(None).cast("int").alias("age_days"),
    )
    return on_invoices.unionByName(older).where("open_amt > 0")


RECEIVABLES_AGING_SQL = BALANCE_LEDGER_SQL.replace(
    "SELECT invoice_no, customer_id, prev_balance, total_amt_to_pay, net_total, curr_balance FROM walk",
    """, charges AS (
  SELECT w.customer_id, w.invoice_no, i.invoice_time, w.curr_balance,
         GREATEST(COALESCE(f.amount - f.discount, 0), 0) AS charge,
         ROW_NUMBER() OVER (PARTITION BY w.customer_id ORDER BY w.invoice_no DESC) AS back
  FROM walk w JOIN facts f USING (invoice_no) JOIN invoices i USING (invoice_no)),
debts AS (
  SELECT customer_id, curr_balance AS balance FROM charges WHERE back = 1
  UNION ALL
  SELECT customer_id, customer_balance_amt FROM customer_accounts WHERE customer_id NOT IN (SELECT customer_id FROM charges)),
spread AS (
  SELECT c.*, d.balance,
         COALESCE(SUM(charge) OVER (PARTITION BY customer_id ORDER BY invoice_no DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM charges c JOIN debts d USING (customer_id) WHERE d.balance > 0)
SELECT customer_id, invoice_no, invoice_time, LEAST(charge, balance - newer)::DECIMAL(18,2) AS open_amt,
       date_diff('day', invoice_time::DATE, (SELECT MAX(invoice_time)::DATE FROM invoices))::INT AS age_days
FROM spread WHERE LEAST(charge, balance - newer) > 0
UNION ALL
SELECT customer_id, 0, NULL, (balance - charged)::DECIMAL(18,2), NULL
FROM (SELECT d.customer_id, d.balance, COALESCE((SELECT SUM(charge) FROM charges c WHERE c.customer_id = d.customer_id), 0) AS charged FROM debts d)
WHERE balance > charged AND balance > 0""",
)
