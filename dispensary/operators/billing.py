"""Invoices: the balance ledger, invoice lines, registers, quotes and income.

The ledger runs each customer's balance through their invoices in issue
order. A NULL amount, discount or payment makes that invoice's balance NULL,
and the next invoice starts again from zero, so the running balance is a sum
restarted at every NULL: a segmented running sum, computed with windows
instead of a row-at-a-time loop.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.ids import stable
from dispensary.functions.storage import run_folder
from dispensary.functions.text import NOT_AVAILABLE, UNKNOWN_SUPPLIER, joined, money_text, timestamp_text
from dispensary.operators.orders import SESSION_KEY
from dispensary.sources.tables import Tables, tables_of

BALANCE = T.DecimalType(18, 2)
AMOUNT = T.DecimalType(20, 2)


def session_amounts(purchases: DataFrame) -> DataFrame:
    """Sum of total_amt per session key over all its lines."""
    return (
        purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(F.sum("total_amt").alias("amount"))
    )


def invoice_facts(db: Tables) -> DataFrame:
    """Per invoice with a session of a known customer: amount, discount, paid, opening balance."""
    sessions = db.purchase_sessions.where(F.col("customer_id").isNotNull()).select(
        "purchase_session_id", *SESSION_KEY
    )
    payments = db.payments.select("payment_id", F.col("payment_amt").alias("_payment_amt"))
    opening = db.customer_accounts.select("customer_id", F.col("customer_balance_amt").alias("opening"))
    return (
        db.invoices.join(sessions, "purchase_session_id", "inner")
        .join(session_amounts(db.purchases), SESSION_KEY, "left")
        .join(payments, "payment_id", "left")
        .join(opening, "customer_id", "left")
        .withColumn(
            "paid",
            F.when(F.col("payment_id").isNull(), F.lit(0).cast(T.DecimalType(10, 2))).otherwise(
                F.col("_payment_amt")
            ),
        )
        .drop("_payment_amt")
    )


# Rows per ledger block: only a customer with more invoices than this is scanned in several blocks.
ROWS_PER_BLOCK = 1_000_000


def invoice_owners(db: Tables) -> DataFrame:
    """The customer_id of every invoice, one row each."""
    sessions = db.purchase_sessions.where(F.col("customer_id").isNotNull()).select("purchase_session_id", "customer_id")
    return db.invoices.select("purchase_session_id").join(sessions, "purchase_session_id").select("customer_id")


def _blocks(facts: DataFrame, order: str, blocks: int) -> DataFrame:
    """Cut rows into ordered blocks of the ``order`` column, at its approximate quantiles.

    Blocks split a heavy customer's history into pieces that are scanned in
    parallel; only the carried balance crosses block boundaries.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / blocks for i in range(1, blocks)]
    cuts = facts.select(F.col(order).cast("double").alias("_o")).approxQuantile("_o", probs, 0.01) if probs else []
    splits = [float("-inf")] + sorted(set(c for c in cuts if c is not None)) + [float("inf")]
    if len(splits) < 3:
        return facts.withColumn("_block", F.lit(0))
    with_key = facts.withColumn("_o", F.col(order).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_o", outputCol="_block", handleInvalid="keep")
        .transform(with_key)
        .withColumn("_block", F.col("_block").cast("int"))
        .drop("_o")
    )


def run_balances(
    facts: DataFrame,
    order: str = "invoice_no",
    blocks: int | None = None,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Add prev_balance, total_amt_to_pay, net_total and curr_balance to invoice facts.

    ``facts`` needs customer_id, the ``order`` column, amount, discount, paid
    and opening (the balance before the first row). The balance is
    ``opening + running sum of (amount - discount - paid)``, restarted from 0
    after every row whose delta is NULL (that row's balance is NULL).

    Most customers have a short history, which one window scans. Longer ones than ``ROWS_PER_BLOCK``
    are scanned in two levels: each (customer, block) on its own, then a scan over the per-block
    summaries gives the balance carried into each block, so no window holds such a history.
    ``owners`` has the customer_id of every fact; pass it when the facts are costly to build.
    ``blocks`` cuts every history into so many blocks, long or not.
    """
    if blocks is not None:
        return _scan(facts, order, blocks)
    histories = (facts if owners is None else owners).groupBy("customer_id").agg(F.count("*").alias("_n"))
    longest = histories.agg(F.max("_n")).first()[0] or 0
    if longest <= ROWS_PER_BLOCK:
        return _scan(facts, order, 1)
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Both parts read the facts, a join over the largest tables.
    facts, long = stable(facts), stable(histories.where(F.col("_n") > ROWS_PER_BLOCK).select("customer_id"))
    short = _scan(facts.join(long, "customer_id", "left_anti"), order, 1)
    return short.unionByName(_scan(facts.join(long, "customer_id", "left_semi"), order, min(partitions, -(-longest // ROWS_PER_BLOCK))))


def _scan(facts: DataFrame, order: str, blocks: int) -> DataFrame:
    """The ledger columns of facts whose histories are all cut into ``blocks`` blocks."""
    rows = _blocks(facts, order, max(blocks, 1)).withColumn(
        "_delta", F.col("amount") - F.col("discount") - F.col("paid")
    ).withColumn("_reset", F.col("_delta").isNull().cast("int"))

    key = ["customer_id", "_block"]
    ordered = Window.partitionBy(*key).orderBy(order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Segmented running sum on one window spec: the running sum minus its value at the last reset.
    rows = (
        rows.withColumn("_cum", F.coalesce(F.sum("_delta").over(upto), F.lit(0)))
        .withColumn("_seg", F.sum("_reset").over(upto))
        .withColumn("_pos", F.row_number().over(ordered))
    )
    at_reset = F.last(F.when(F.col("_reset") == 1, F.col("_cum")), ignorenulls=True).over(upto)
    rows = rows.withColumn("_run", F.col("_cum") - F.coalesce(at_reset, F.lit(0)))
    if blocks <= 1:
        # One block holds every customer's whole history, so each block starts from the opening
        # balance: no carried balances to compute, no summary scan and no materialized copy.
        rows = rows.withColumn("_block_rank", F.lit(1)).withColumn(
            "_carry_in", F.lit(None).cast(BALANCE)
        ).withColumn("_prev_ends_null", F.lit(None).cast("int"))
        return _ledger_columns(rows, ordered)
    # Written once to the checkpoint folder: both the per-block summary and the final rows read it,
    # so the facts (a join over the largest tables) are not computed twice.
    rows = stable(rows)

    summary = rows.groupBy(*key).agg(
        F.max("_seg").alias("_resets"),
        F.max_by("_cum", "_pos").alias("_sum"),
        F.max_by("_run", "_pos").alias("_tail"),
        F.max_by("_reset", "_pos").alias("_ends_null"),
        F.first("opening").alias("_opening"),
    )
    by_block = Window.partitionBy("customer_id").orderBy("_block")
    upto_block = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Balance (NULL read as 0) after each block: from the last block with a reset, its tail plus
    # the sums of the blocks since; before any reset, the opening plus all sums so far.
    summary = summary.withColumn("_cum_sum", F.sum("_sum").over(upto_block))
    last_reset = F.last(
        F.when(F.col("_resets") > 0, F.struct(F.col("_tail").alias("t"), F.col("_cum_sum").alias("c"))),
        ignorenulls=True,
    ).over(upto_block)
    summary = summary.withColumn("_last_reset", last_reset).withColumn(
        "_carry_out",
        F.when(
            F.col("_last_reset").isNotNull(),
            F.col("_last_reset.t") + F.col("_cum_sum") - F.col("_last_reset.c"),
        ).otherwise(F.coalesce(F.col("_opening"), F.lit(0)) + F.col("_cum_sum")),
    )
    summary = summary.select(
        *key,
        F.lag("_carry_out").over(by_block).alias("_carry_in"),
        F.lag("_ends_null").over(by_block).alias("_prev_ends_null"),
        F.row_number().over(by_block).alias("_block_rank"),
    )
    return _ledger_columns(rows.join(summary, key, "left"), ordered)


def _ledger_columns(rows: DataFrame, ordered: Window) -> DataFrame:
    """The four ledger columns from the in-block running sums and the balance carried into the block."""
    carry = F.when(F.col("_block_rank") == 1, F.coalesce(F.col("opening"), F.lit(0))).otherwise(
        F.coalesce(F.col("_carry_in"), F.lit(0))
    )
    balance = F.when(F.col("_delta").isNull(), F.lit(None)).otherwise(
        F.when(F.col("_seg") == 0, carry).otherwise(F.lit(0)) + F.col("_run")
    )
    rows = rows.withColumn("curr_balance", balance.cast(BALANCE))
    first_of_block_prev = F.when(F.col("_block_rank") == 1, F.col("opening")).otherwise(
        F.when(F.col("_prev_ends_null") == 1, F.lit(None)).otherwise(F.col("_carry_in"))
    )
    prev = F.when(F.col("_pos") == 1, first_of_block_prev).otherwise(
        F.lag("curr_balance").over(ordered)
    )
    out = (
        rows.withColumn("prev_balance", prev.cast(BALANCE))
        .withColumn(
            "total_amt_to_pay",
            (F.col("amount") + F.coalesce(F.col("prev_balance"), F.lit(0))).cast(BALANCE),
        )
        .withColumn("net_total", (F.col("total_amt_to_pay") - F.col("discount")).cast(BALANCE))
    )
    return out.drop(
        "_block", "_delta", "_reset", "_cum", "_seg", "_run", "_pos", "_carry_in", "_prev_ends_null", "_block_rank"
    )


def ledger(db: Tables) -> DataFrame:
    """Invoice facts with the four ledger columns."""
    return run_balances(invoice_facts(db), owners=invoice_owners(db))


# What the written ledger holds.
LEDGER_COLUMNS = ["invoice_no", "customer_id", "admin_username", "prev_balance", "total_amt_to_pay", "net_total", "curr_balance"]


def with_ledger(db: Tables) -> Tables:
    """The same tables with their ledger written once to a run folder, for jobs that read it several times.

    Tables changed by ``replace`` compute their own ledger again.
    """
    if db.written_ledger is not None:
        return db
    path = os.path.join(run_folder(db.spark, "ledger"), "ledger.parquet")
    rows = ledger(db).select(*LEDGER_COLUMNS)
    rows.write.parquet(path)
    again = db.replace()
    again.written_ledger = db.spark.read.schema(rows.schema).parquet(path)
    return again


def ledger_columns(db: Tables, *columns: str) -> DataFrame:
    """Some of ``LEDGER_COLUMNS`` for every invoice, read from the written ledger if the tables have one."""
    return (ledger(db) if db.written_ledger is None else db.written_ledger).select(*columns)


def balance_ledger(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every invoice's previous balance, total to pay, net total and closing balance."""
    db = tables_of(db, root)
    return ledger_columns(
        db, "invoice_no", "customer_id", "prev_balance", "total_amt_to_pay", "net_total", "curr_balance"
    )


BALANCE_LEDGER_SQL = """
WITH RECURSIVE facts AS (
  SELECT i.invoice_no, s.customer_id,
         (SELECT SUM(p.total_amt) FROM purchases p
          WHERE p.customer_id = s.customer_id AND p.purchase_time = s.purchase_time) AS amount,
         i.discount,
         CASE WHEN i.payment_id IS NULL THEN 0
              ELSE (SELECT payment_amt FROM payments y WHERE y.payment_id = i.payment_id) END AS paid,
         (SELECT customer_balance_amt FROM customer_accounts c WHERE c.customer_id = s.customer_id) AS opening,
         ROW_NUMBER() OVER (PARTITION BY s.customer_id ORDER BY i.invoice_no) AS k
  FROM invoices i JOIN purchase_sessions s USING (purchase_session_id)
  WHERE s.customer_id IS NOT NULL),
walk AS (
  SELECT invoice_no, customer_id, k, opening::DECIMAL(18,2) AS prev_balance,
         (amount + COALESCE(opening, 0))::DECIMAL(18,2) AS total_amt_to_pay,
         (amount + COALESCE(opening, 0) - discount)::DECIMAL(18,2) AS net_total,
         (amount + COALESCE(opening, 0) - discount - paid)::DECIMAL(18,2) AS curr_balance
  FROM facts WHERE k = 1
  UNION ALL
  SELECT f.invoice_no, f.customer_id, f.k, w.curr_balance,
         (f.amount + COALESCE(w.curr_balance, 0))::DECIMAL(18,2),
         (f.amount + COALESCE(w.curr_balance, 0) - f.discount)::DECIMAL(18,2),
         (f.amount + COALESCE(w.curr_balance, 0) - f.discount - f.paid)::DECIMAL(18,2)
  FROM walk w JOIN facts f ON f.customer_id = w.customer_id AND f.k = w.k + 1)
SELECT invoice_no, customer_id, prev_balance, total_amt_to_pay, net_total, curr_balance FROM walk
"""


def customer_balances(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Each customer's current balance: their latest invoice's closing balance, else the stored one."""
    db = tables_of(db, root)
    latest = ledger_columns(db, "invoice_no", "customer_id", "curr_balance").groupBy("customer_id").agg(
        F.max("invoice_no").alias("last_invoice_no"),
        F.max_by("curr_balance", "invoice_no").alias("_closing"),
        F.count("*").alias("invoices"),
    )
    return (
        db.customer_accounts.select("customer_id", "customer_balance_amt")
        .join(latest, "customer_id", "left")
        .select(
            "customer_id",
            "last_invoice_no",
            F.when(F.col("last_invoice_no").isNull(), F.col("customer_balance_amt"))
            .otherwise(F.col("_closing"))
            .cast(BALANCE)
            .alias("balance"),
            F.coalesce("invoices", F.lit(0).cast("bigint")).alias("invoices"),
        )
    )


def closing_balances(db: Tables) -> DataFrame:
    """customer_id -> balance for every customer (see :func:`customer_balances`)."""
    return customer_balances(db).select("customer_id", "balance")


CUSTOMER_BALANCES_SQL = (
    BALANCE_LEDGER_SQL.replace(
        "SELECT invoice_no, customer_id, prev_balance, total_amt_to_pay, net_total, curr_balance FROM walk",
        """, led AS (SELECT * FROM walk)
SELECT c.customer_id, l.last_no AS last_invoice_no,
       CASE WHEN l.last_no IS NULL THEN c.customer_balance_amt::DECIMAL(18,2)
            ELSE (SELECT curr_balance FROM led WHERE led.invoice_no = l.last_no) END AS balance,
       COALESCE(l.n, 0) AS invoices
FROM customer_accounts c
LEFT JOIN (SELECT customer_id, MAX(invoice_no) AS last_no, COUNT(*) AS n FROM led GROUP BY 1) l
  USING (customer_id)""",
    )
)


def admin_income(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Per admin, the sum of the net totals of the invoices they issued."""
    db = tables_of(db, root)
    per_admin = ledger_columns(db, "admin_username", "net_total").groupBy("admin_username").agg(F.sum("net_total").alias("income"))
    return db.admins.join(per_admin, "admin_username", "left").select(
        "admin_username", F.coalesce("income", F.lit(0).cast(T.DecimalType(28, 2))).alias("income")
    )


ADMIN_INCOME_SQL = BALANCE_LEDGER_SQL.replace(
    "SELECT invoice_no, customer_id, prev_balance, total_amt_to_pay, net_total, curr_balance FROM walk",
    """SELECT a.admin_username, COALESCE(SUM(w.net_total), 0)::DECIMAL(28,2) AS income
FROM admins a
LEFT JOIN invoices i ON i.admin_username = a.admin_username
LEFT JOIN walk w ON w.invoice_no = i.invoice_no
GROUP BY a.admin_username""",
)


def invoice_heads(db: Tables, invoices: DataFrame | None = None) -> DataFrame:
    """Invoices with a session of a known customer, the customer's name and the attached payment."""
    sessions = db.purchase_sessions.select("purchase_session_id", *SESSION_KEY)
    payments = db.payments.select("payment_id", "payment_amt", "payment_time")
    return (
        (db.invoices if invoices is None else invoices)
        .select("invoice_no", "purchase_session_id", "admin_username", "discount", "payment_id")
        .join(payments, "payment_id", "left")
        .join(sessions, "purchase_session_id", "inner")
        .join(db.customer_accounts.select("customer_id", "customer_name"), "customer_id", "inner")
    )


def _described(db: Tables, lines: DataFrame) -> DataFrame:
    """Lines of stored medicines with the medicine's columns and the supplier's name."""
    medicines = db.medicines.select(
        "medicine_id", "medicine_name", "medicine_composition", "medicine_price", "medicine_expiry_date"
    )
    suppliers = db.distributors.select("supplier_id", F.col("supplier_name").alias("_supplier_name"))
    return (
        lines.join(medicines, "medicine_id", "inner")
        .join(suppliers, "supplier_id", "left")
        .withColumn("supplier_name", F.coalesce("_supplier_name", F.lit(UNKNOWN_SUPPLIER)))
        .drop("_supplier_name", "supplier_id")
    )


LINE_COLUMNS = ["purchase_id", "medicine_id", "supplier_id", "purchased_quantity", "total_amt"]


def invoice_lines(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One row per invoiced purchase line with medicine, customer, supplier, admin and payment."""
    db = tables_of(db, root)
    # Heads are joined among themselves first: there are far fewer of them than lines.
    lines = _described(db, db.purchases.select(*SESSION_KEY, *LINE_COLUMNS))
    return invoice_heads(db).join(lines, SESSION_KEY, "inner").select(
        "invoice_no",
        "purchase_id",
        "customer_id",
        "customer_name",
        "medicine_id",
        "medicine_name",
        "medicine_composition",
        "medicine_price",
        "medicine_expiry_date",
        "supplier_name",
        "purchased_quantity",
        "total_amt",
        "admin_username",
        "discount",
        "payment_id",
        "payment_amt",
        "payment_time",
    )


INVOICE_LINES_SQL = """
SELECT i.invoice_no, p.purchase_id, c.customer_id, c.customer_name, m.medicine_id, m.medicine_name,
       m.medicine_composition, m.medicine_price, m.medicine_expiry_date,
       COALESCE(d.supplier_name, 'Unknown') AS supplier_name, p.purchased_quantity, p.total_amt,
       i.admin_username, i.discount, i.payment_id, y.payment_amt, y.payment_time
FROM invoices i
JOIN purchase_sessions s ON s.purchase_session_id = i.purchase_session_id
JOIN purchases p ON p.customer_id = s.customer_id AND p.purchase_time = s.purchase_time
JOIN medicines m ON m.medicine_id = p.medicine_id
JOIN customer_accounts c ON c.customer_id = s.customer_id
LEFT JOIN distributors d ON d.supplier_id = p.supplier_id
LEFT JOIN payments y ON y.payment_id = i.payment_id
"""

# The seven item lists of an invoice, in print order, and the text each one joins of a line.
ITEM_LISTS = {
    "medicine_names": lambda e: e["medicine_name"],
    "compositions": lambda e: e["medicine_composition"],
    "suppliers": lambda e: e["supplier_name"],
    "expiry_dates": lambda e: F.date_format(e["medicine_expiry_date"], "yyyy-MM-dd"),
    "prices": lambda e: e["medicine_price"].cast("string"),
    "quantities": lambda e: e["purchased_quantity"].cast("string"),
    "amounts": lambda e: e["total_amt"].cast("string"),
}


def _sorted_items(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: described lines as an array sorted by lower(name), then purchase id, and their sum.

    Only the stored columns travel; texts derived from an item are made after its group is put together.
    """
    item = F.struct(
        "purchase_id",
        "medicine_name",
        "medicine_composition",
        "supplier_name",
        "medicine_expiry_date",
        "medicine_price",
        "purchased_quantity",
        "total_amt",
    )
    by_name = F.array_sort(
        F.transform("_items", lambda e: F.struct(F.lower(e["medicine_name"]).alias("sort_name"), e.alias("item")))
    )
    return (
        lines.groupBy(*keys)
        .agg(F.collect_list(item).alias("_items"), F.sum("total_amt").alias("session_amount"))
        .select(*keys, F.transform(by_name, lambda e: e["item"]).alias("items"), "session_amount")
    )


def invoice_items(db: Tables, invoices: DataFrame | None = None) -> DataFrame:
    """The sorted lines of each invoice; a line finds its invoice first and carries only its number to the medicines."""
    heads = invoice_heads(db, invoices).select("invoice_no", *SESSION_KEY)
    lines = db.purchases.select(*SESSION_KEY, *LINE_COLUMNS).join(heads, SESSION_KEY, "inner").drop(*SESSION_KEY)
    return _sorted_items(_described(db, lines), ["invoice_no"])


def _item_lists(distinct: bool = False) -> list[Column]:
    cols = []
    for name, text in ITEM_LISTS.items():
        values = F.transform("items", text)
        if distinct:
            values = F.array_distinct(values)
        cols.append(joined(values).alias(name))
    return cols


def invoice_register(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One row per invoice with line lists ordered by medicine name and the ledger amounts."""
    db = tables_of(db, root)
    led = balance_ledger(db)
    admins = db.admins.select(F.col("admin_username").alias("_known_admin")).distinct()
    payments = db.payments.select("payment_id", F.col("payment_amt").alias("amount_paid"), "payment_time")
    return (
        db.invoices.select("invoice_no", "invoice_time", "admin_username", "discount", "payment_id")
        .join(admins, F.col("admin_username") == F.col("_known_admin"), "left")
        .join(payments, "payment_id", "left")
        .join(led, "invoice_no", "inner")
        .join(invoice_items(db), "invoice_no", "inner")
        .select(
            "invoice_no",
            "invoice_time",
            "customer_id",
            F.col("_known_admin").alias("admin_username"),
            *_item_lists(),
            "session_amount",
            "prev_balance",
            "total_amt_to_pay",
            "discount",
            "net_total",
            "amount_paid",
            "payment_time",
            "curr_balance",
        )
    )


_REGISTER_SQL = """
WITH lines AS ({lines}),
ledger AS ({ledger}),
items AS (
  SELECT invoice_no,
         string_agg(medicine_name, ', ' ORDER BY lower(medicine_name), purchase_id) AS medicine_names,
         string_agg(medicine_composition, ', ' ORDER BY lower(medicine_name), purchase_id) AS compositions,
         string_agg(supplier_name, ', ' ORDER BY lower(medicine_name), purchase_id) AS suppliers,
         string_agg(strftime(medicine_expiry_date, '%Y-%m-%d'), ', ' ORDER BY lower(medicine_name), purchase_id) AS expiry_dates,
         string_agg(medicine_price::VARCHAR, ', ' ORDER BY lower(medicine_name), purchase_id) AS prices,
         string_agg(purchased_quantity::VARCHAR, ', ' ORDER BY lower(medicine_name), purchase_id) AS quantities,
         string_agg(total_amt::VARCHAR, ', ' ORDER BY lower(medicine_name), purchase_id) AS amounts,
         string_agg(purchase_id::VARCHAR, ', ' ORDER BY lower(medicine_name), purchase_id) AS purchase_ids,
         SUM(total_amt)::DECIMAL(20,2) AS session_amount
  FROM lines GROUP BY invoice_no)
"""

INVOICE_REGISTER_SQL = _REGISTER_SQL.format(
    lines=INVOICE_LINES_SQL, ledger=BALANCE_LEDGER_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE")
) + """
SELECT i.invoice_no, i.invoice_time, l.customer_id,
       CASE WHEN i.admin_username IN (SELECT admin_username FROM admins) THEN i.admin_username END AS admin_username,
       t.medicine_names, t.compositions, t.suppliers, t.expiry_dates, t.prices, t.quantities, t.amounts,
       t.session_amount, l.prev_balance, l.total_amt_to_pay, i.discount, l.net_total,
       y.payment_amt AS amount_paid, y.payment_time, l.curr_balance
FROM invoices i JOIN items t USING (invoice_no) JOIN ledger l USING (invoice_no)
LEFT JOIN payments y ON y.payment_id = i.payment_id
"""

PENDING_INVOICES_SQL = _REGISTER_SQL.format(lines=INVOICE_LINES_SQL, ledger=BALANCE_LEDGER_SQL) + """
SELECT i.invoice_no, i.purchase_session_id, l.customer_id,
       CASE WHEN i.admin_username IN (SELECT admin_username FROM admins) THEN i.admin_username END AS admin_username,
       t.medicine_names, t.compositions, t.suppliers, t.expiry_dates, t.prices, t.quantities, t.amounts,
       t.purchase_ids, t.session_amount, l.prev_balance, l.total_amt_to_pay, i.discount, l.net_total
FROM invoices i JOIN items t USING (invoice_no) JOIN ledger l USING (invoice_no)
WHERE i.payment_id IS NULL
"""


def pending_invoices(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """The invoice register for unpaid invoices, with session id and purchase ids."""
    db = tables_of(db, root)
    unpaid = db.invoices.where(F.col("payment_id").isNull())
    led = ledger_columns(db, "invoice_no", "customer_id", "prev_balance", "total_amt_to_pay", "net_total")
    admins = db.admins.select(F.col("admin_username").alias("_known_admin")).distinct()
    return (
        unpaid.select("invoice_no", "purchase_session_id", "admin_username", "discount")
        .join(admins, F.col("admin_username") == F.col("_known_admin"), "left")
        .join(led, "invoice_no", "inner")
        .join(invoice_items(db, unpaid), "invoice_no", "inner")
        .select(
            "invoice_no",
            "purchase_session_id",
            "customer_id",
            F.col("_known_admin").alias("admin_username"),
            *_item_lists(),
            joined(F.transform("items", lambda e: e["purchase_id"].cast("string"))).alias("purchase_ids"),
            "session_amount",
            "prev_balance",
            "total_amt_to_pay",
            "discount",
            "net_total",
        )
    )


def pending_quote(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Each unpaid invoice quoted for payment: distinct item lists and the amount due."""
    db = tables_of(db, root)
    unpaid = db.invoices.where(F.col("payment_id").isNull())
    led = ledger_columns(db, "invoice_no", "customer_id", "net_total")
    names = db.customer_accounts.select("customer_id", "customer_name")
    return (
        led.join(names, "customer_id", "left")
        .join(invoice_items(db, unpaid), "invoice_no", "inner")
        .select(
            "invoice_no",
            "customer_name",
            *_item_lists(distinct=True),
            "net_total",
            F.col("net_total").alias("amount_due"),
        )
    )


# Subject and body of the invoice e-mail; the body quotes the purchase time.
NOTICE_SUBJECT = "Invoice Generated"
NOTICE_BODY = (
    "Your invoice has been generated for purchase made on {time}. "
    "Please do payment by logging into your dashboard in our website."
)


def _notice_body(time_text: Column) -> Column:
    before, after = NOTICE_BODY.split("{time}")
    return F.concat(F.lit(before), time_text, F.lit(after))


def invoice_notices(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One e-mail notice per admin-issued invoice whose customer has an e-mail address."""
    db = tables_of(db, root)
    sessions = db.purchase_sessions.select("purchase_session_id", *SESSION_KEY)
    emails = db.customer_accounts.where(
        F.col("customer_email").isNotNull() & (F.col("customer_email") != "")
    ).select("customer_id", "customer_email")
    return (
        db.invoices.where(F.col("admin_username").isNotNull())
        .select("invoice_no", "purchase_session_id")
        .join(sessions, "purchase_session_id", "inner")
        .join(emails, "customer_id", "inner")
        .select(
            "invoice_no",
            F.col("customer_email").alias("recipient"),
            F.lit(NOTICE_SUBJECT).alias("subject"),
            _notice_body(timestamp_text("purchase_time")).alias("body"),
        )
    )


INVOICE_NOTICES_SQL = """
SELECT i.invoice_no, c.customer_email AS recipient, 'Invoice Generated' AS subject,
       'Your invoice has been generated for purchase made on ' || strftime(s.purchase_time, '%Y-%m-%d %H:%M:%S')
       || '. Please do payment by logging into your dashboard in our website.' AS body
FROM invoices i
JOIN purchase_sessions s USING (purchase_session_id)
JOIN customer_accounts c ON c.customer_id = s.customer_id
WHERE i.admin_username IS NOT NULL AND c.customer_email IS NOT NULL AND c.customer_email <> ''
"""


def append_notices(notices: DataFrame, outbox_path: str) -> None:
    """Append the notices whose invoice is not yet in the outbox, so a rerun sends nothing twice."""
    spark = notices.sparkSession
    try:
        sent = spark.read.parquet(outbox_path).select("invoice_no")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc).lower():
            raise
        fresh = notices
    else:
        fresh = notices.join(sent, "invoice_no", "left_anti")
    fresh.write.mode("append").parquet(outbox_path)


# Most lines printed on one invoice document.
DOCUMENT_LINE_CAP = 15


def invoice_documents(
    db: "Tables | SparkSession", root: str | None = None, *, max_lines: int = DOCUMENT_LINE_CAP
) -> DataFrame:
    """One printable record per invoice with lines: header, first lines by name, six amounts."""
    db = tables_of(db, root)
    shown = F.transform(
        F.slice("items", 1, max_lines),
        lambda e: F.struct(
            e["medicine_name"].alias("medicine_name"),
            e["medicine_composition"].alias("medicine_composition"),
            e["supplier_name"].alias("supplier_name"),
            F.date_format(e["medicine_expiry_date"], "yyyy-MM-dd").alias("expiry_date"),
            e["purchased_quantity"].alias("quantity"),
            money_text(e["medicine_price"]).alias("unit_price"),
            money_text(e["total_amt"]).alias("amount"),
        ),
    )
    led = balance_ledger(db)
    payments = db.payments.select("payment_id", F.col("payment_amt").alias("_attached"))
    names = db.customer_accounts.select("customer_id", "customer_name")
    return (
        db.invoices.select("invoice_no", "invoice_time", "admin_username", "discount", "payment_id")
        .join(payments, "payment_id", "left")
        .join(led.join(names, "customer_id", "left"), "invoice_no", "left")
        .join(invoice_items(db), "invoice_no", "inner")
        .select(
            "invoice_no",
            "customer_name",
            timestamp_text("invoice_time").alias("invoice_time"),
            F.coalesce("admin_username", F.lit(NOT_AVAILABLE)).alias("admin"),
            F.size("items").alias("line_count"),
            shown.alias("lines"),
            money_text("prev_balance").alias("prev_balance"),
            money_text("total_amt_to_pay").alias("total_amt_to_pay"),
            money_text("discount").alias("discount"),
            money_text("net_total").alias("net_total"),
            money_text("_attached").alias("paid"),
            money_text("curr_balance").alias("curr_balance"),
        )
    )


PENDING_QUOTE_SQL = _REGISTER_SQL.replace(
    "string_agg(", "list("
).replace(", ', ' ORDER BY", " ORDER BY").format(lines=INVOICE_LINES_SQL, ledger=BALANCE_LEDGER_SQL) + """
SELECT i.invoice_no, c.customer_name,
       array_to_string(list_filter(t.medicine_names, lambda x, k: list_position(t.medicine_names, x) = k), ', ') AS medicine_names,
       array_to_string(list_filter(t.compositions, lambda x, k: list_position(t.compositions, x) = k), ', ') AS compositions,
       array_to_string(list_filter(t.suppliers, lambda x, k: list_position(t.suppliers, x) = k), ', ') AS suppliers,
       array_to_string(list_filter(t.expiry_dates, lambda x, k: list_position(t.expiry_dates, x) = k), ', ') AS expiry_dates,
       array_to_string(list_filter(t.prices, lambda x, k: list_position(t.prices, x) = k), ', ') AS prices,
       array_to_string(list_filter(t.quantities, lambda x, k: list_position(t.quantities, x) = k), ', ') AS quantities,
       array_to_string(list_filter(t.amounts, lambda x, k: list_position(t.amounts, x) = k), ', ') AS amounts,
       l.net_total, l.net_total AS amount_due
FROM invoices i JOIN items t USING (invoice_no) JOIN ledger l USING (invoice_no)
LEFT JOIN customer_accounts c ON c.customer_id = l.customer_id
WHERE i.payment_id IS NULL
"""
