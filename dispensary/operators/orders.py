"""Purchase lines, sessions and carts.

A purchase session is all lines with the same ``(customer_id, purchase_time)``;
the session table only names these keys. Lines always meet sessions on both
columns, never on time alone, so customers who share a second stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import max_id, number_in_order
from dispensary.functions.parts import dealt
from dispensary.sources.tables import Tables, tables_of

SESSION_KEY = ["customer_id", "purchase_time"]


def invoiced_keys(db: Tables, tasks: int = 1) -> DataFrame:
    """Session keys named by at least one invoice, dealt over ``tasks`` tasks if more than one."""
    named = db.invoices.select("purchase_session_id").where(F.col("purchase_session_id").isNotNull())
    keys = (
        db.purchase_sessions.join(named, "purchase_session_id", "left_semi")
        .select(*SESSION_KEY)
        .where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
    )
    return dealt(keys, tasks, *SESSION_KEY).distinct()


def cart_lines(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Lines whose session has no invoice (lines without a session included)."""
    db = tables_of(db, root)
    medicines = db.medicines.select(
        "medicine_id",
        "medicine_name",
        "medicine_composition",
        "medicine_type",
        "medicine_price",
        F.col("medicine_img").isNotNull().alias("has_image"),
    )
    return (
        db.purchases.join(invoiced_keys(db), SESSION_KEY, "left_anti")
        .join(medicines, "medicine_id", "inner")
        .select(
            "purchase_id",
            "customer_id",
            "purchase_time",
            "medicine_id",
            "medicine_name",
            "medicine_composition",
            "medicine_type",
            "medicine_price",
            "purchased_quantity",
            "total_amt",
            "has_image",
        )
    )


_INVOICED_KEYS_SQL = """
invoiced AS (
  SELECT DISTINCT s.customer_id, s.purchase_time FROM purchase_sessions s
  WHERE s.purchase_session_id IN (SELECT purchase_session_id FROM invoices)
    AND s.customer_id IS NOT NULL AND s.purchase_time IS NOT NULL),
cart AS (
  SELECT p.purchase_id, p.customer_id, p.purchase_time, p.medicine_id, m.medicine_name,
         m.medicine_composition, m.medicine_type, m.medicine_price, p.purchased_quantity,
         p.total_amt, m.medicine_img IS NOT NULL AS has_image, p.supplier_id
  FROM purchases p JOIN medicines m USING (medicine_id)
  WHERE NOT EXISTS (SELECT 1 FROM invoiced i
                    WHERE i.customer_id = p.customer_id AND i.purchase_time = p.purchase_time))
"""

CART_LINES_SQL = (
    "WITH "
    + _INVOICED_KEYS_SQL
    + """
SELECT purchase_id, customer_id, purchase_time, medicine_id, medicine_name, medicine_composition,
       medicine_type, medicine_price, purchased_quantity, total_amt, has_image
FROM cart
"""
)


def cart_counts(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Cart lines and open sessions per customer with anything in the cart."""
    lines = cart_lines(db, root)
    return lines.groupBy("customer_id").agg(
        F.count("*").alias("cart_lines"), F.countDistinct("purchase_time").alias("open_sessions")
    )


CART_COUNTS_SQL = (
    "WITH "
    + _INVOICED_KEYS_SQL
    + """
SELECT customer_id, COUNT(*) AS cart_lines, COUNT(DISTINCT purchase_time) AS open_sessions
FROM cart GROUP BY customer_id
"""
)


# Result rows that one part of a medicine's cart lines may give; a best seller with many suppliers gives far more.
ROWS_PER_PART = 1_000_000


def supplier_options(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every stock row of each cart line's medicine, marking the line's chosen supplier."""
    db = tables_of(db, root)
    lines = (
        db.purchases.join(invoiced_keys(db), SESSION_KEY, "left_anti")
        .join(db.medicines.select("medicine_id"), "medicine_id", "left_semi")
        .select("purchase_id", "medicine_id", F.col("supplier_id").alias("line_supplier_id"))
    )
    stock = db.stocks.join(
        db.distributors.select("supplier_id", "supplier_name"), "supplier_id", "left"
    )
    # Lines of such a medicine are dealt over several tasks, and its stock rows are repeated for each.
    sold = db.purchases.groupBy("medicine_id").agg(F.count("*").alias("_lines"))
    held = db.stocks.groupBy("medicine_id").agg(F.count("*").alias("_held"))
    large = (
        sold.join(held, "medicine_id")
        .select("medicine_id", F.ceil(F.col("_lines") * F.col("_held") / ROWS_PER_PART).cast("int").alias("_parts"))
        .where("_parts > 1")
    )
    parts = F.coalesce("_parts", F.lit(1))
    lines = lines.join(F.broadcast(large), "medicine_id", "left").withColumn("_part", F.pmod(F.xxhash64("purchase_id"), parts).cast("int"))
    stock = stock.join(F.broadcast(large), "medicine_id", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return lines.drop("_parts").join(stock.drop("_parts"), ["medicine_id", "_part"], "inner").select(
        "purchase_id",
        "supplier_id",
        "supplier_name",
        "stock_quantity",
        F.coalesce(F.col("supplier_id") == F.col("line_supplier_id"), F.lit(False)).alias("selected"),
    )


SUPPLIER_OPTIONS_SQL = (
    "WITH "
    + _INVOICED_KEYS_SQL
    + """
SELECT c.purchase_id, s.supplier_id, d.supplier_name, s.stock_quantity,
       COALESCE(s.supplier_id = c.supplier_id, FALSE) AS selected
FROM cart c JOIN stocks s USING (medicine_id)
LEFT JOIN distributors d ON d.supplier_id = s.supplier_id
"""
)


def line_totals(purchases: DataFrame) -> DataFrame:
    """Amount, line count and first purchase id per session key of the lines."""
    return (
        purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("total_amt").alias("actual_amt_to_pay"),
            F.count("*").alias("line_count"),
            F.min("purchase_id").alias("first_purchase_id"),
        )
    )


def session_totals(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every session's amount from its lines; line keys without a session get new ids."""
    db = tables_of(db, root)
    sessions = db.purchase_sessions
    totals = line_totals(db.purchases)
    existing = sessions.join(totals, SESSION_KEY, "left").select(
        "purchase_session_id",
        "customer_id",
        "purchase_time",
        "actual_amt_to_pay",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        F.lit(False).alias("is_new"),
    )
    missing = totals.join(sessions.select(*SESSION_KEY), SESSION_KEY, "left_anti")
    numbered = number_in_order(
        missing, ["first_purchase_id"], "purchase_session_id", max_id(sessions, "purchase_session_id")
    ).select(
        "purchase_session_id",
        "customer_id",
        "purchase_time",
        "actual_amt_to_pay",
        "line_count",
        F.lit(True).alias("is_new"),
    )
    return existing.unionByName(numbered)


SESSION_TOTALS_SQL = """
WITH t AS (
  SELECT customer_id, purchase_time, SUM(total_amt) AS amt, COUNT(*) AS n, MIN(purchase_id) AS first_id
  FROM purchases WHERE customer_id IS NOT NULL AND purchase_time IS NOT NULL
  GROUP BY 1, 2)
SELECT s.purchase_session_id, s.customer_id, s.purchase_time, t.amt AS actual_amt_to_pay,
       COALESCE(t.n, 0) AS line_count, FALSE AS is_new
FROM purchase_sessions s LEFT JOIN t USING (customer_id, purchase_time)
UNION ALL
SELECT (SELECT COALESCE(MAX(purchase_session_id), 0) FROM purchase_sessions)
         + ROW_NUMBER() OVER (ORDER BY t.first_id),
       t.customer_id, t.purchase_time, t.amt, t.n, TRUE
FROM t
WHERE NOT EXISTS (SELECT 1 FROM purchase_sessions s
                  WHERE s.customer_id = t.customer_id AND s.purchase_time = t.purchase_time)
"""


def session_lines(db: Tables) -> DataFrame:
    """Lines with a present medicine, with medicine and supplier names, nested per session key."""
    lines = (
        db.purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
        .join(db.medicines.select("medicine_id", "medicine_name"), "medicine_id", "inner")
        .join(db.distributors.select("supplier_id", "supplier_name"), "supplier_id", "left")
    )
    return lines.groupBy(*SESSION_KEY).agg(
        F.sum("total_amt").alias("amount"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    "purchase_id",
                    "medicine_id",
                    "medicine_name",
                    "supplier_id",
                    "supplier_name",
                    "purchased_quantity",
                    "total_amt",
                )
            )
        ).alias("lines"),
    )


def session_history(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every session of an existing customer that has lines, with its nested lines."""
    db = tables_of(db, root)
    sessions = db.purchase_sessions.join(
        db.customer_accounts.select("customer_id", "customer_name"), "customer_id", "inner"
    )
    return sessions.join(session_lines(db), SESSION_KEY, "inner").select(
        "purchase_session_id", "customer_id", "customer_name", "purchase_time", "amount", "lines"
    )


def open_carts(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Sessions without an invoice, newest first, with the customer's name and e-mail and all details of their lines."""
    db = tables_of(db, root)
    accounts = db.customer_accounts.select("customer_id", "customer_name", "customer_email")
    medicines = db.medicines.select("medicine_id", "medicine_name", "medicine_composition", "medicine_price")
    line = F.struct(
        "purchase_id", *medicines.columns, "supplier_id", "supplier_name", "purchased_quantity", "total_amt"
    )
    return (
        db.purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_time").isNotNull())
        .join(invoiced_keys(db), SESSION_KEY, "left_anti")
        .join(medicines, "medicine_id")
        .join(db.distributors.select("supplier_id", "supplier_name"), "supplier_id", "left")
        .groupBy(*SESSION_KEY)
        .agg(F.sum("total_amt").alias("amount"), F.array_sort(F.collect_list(line)).alias("lines"))
        .join(accounts, "customer_id")
        .select(*accounts.columns, "purchase_time", "amount", "lines")
        .orderBy(F.desc("purchase_time"), "customer_id")
    )


OPEN_CARTS_SQL = (
    "WITH "
    + _INVOICED_KEYS_SQL
    + """
SELECT a.customer_id, a.customer_name, a.customer_email, c.purchase_time, SUM(c.total_amt)::DECIMAL(20,2) AS amount,
       list({'purchase_id': c.purchase_id, 'medicine_id': c.medicine_id, 'medicine_name': c.medicine_name,
             'medicine_composition': c.medicine_composition, 'medicine_price': c.medicine_price,
             'supplier_id': c.supplier_id, 'supplier_name': d.supplier_name,
             'purchased_quantity': c.purchased_quantity, 'total_amt': c.total_amt} ORDER BY c.purchase_id) AS lines
FROM cart c JOIN customer_accounts a USING (customer_id)
LEFT JOIN distributors d ON d.supplier_id = c.supplier_id
WHERE c.purchase_time IS NOT NULL
GROUP BY a.customer_id, a.customer_name, a.customer_email, c.purchase_time
"""
)


def invoice_status(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Whether each session is invoiced, under its smallest invoice number."""
    db = tables_of(db, root)
    per_session = db.invoices.groupBy("purchase_session_id").agg(
        F.min("invoice_no").alias("invoice_no"), F.count("*").alias("invoice_count")
    )
    return (
        db.purchase_sessions.select("purchase_session_id")
        .join(per_session, "purchase_session_id", "left")
        .select(
            "purchase_session_id",
            F.coalesce("invoice_count", F.lit(0).cast("bigint")).alias("invoice_count"),
            "invoice_no",
        )
        .select(
            "purchase_session_id",
            (F.col("invoice_count") > 0).alias("invoiced"),
            "invoice_no",
            "invoice_count",
        )
    )


INVOICE_STATUS_SQL = """
SELECT s.purchase_session_id, COUNT(i.invoice_no) > 0 AS invoiced, MIN(i.invoice_no) AS invoice_no,
       COUNT(i.invoice_no) AS invoice_count
FROM purchase_sessions s LEFT JOIN invoices i USING (purchase_session_id)
GROUP BY s.purchase_session_id
"""


SESSION_HISTORY_SQL = """
SELECT s.purchase_session_id, s.customer_id, c.customer_name, s.purchase_time,
       SUM(p.total_amt)::DECIMAL(20,2) AS amount,
       list({'purchase_id': p.purchase_id, 'medicine_id': p.medicine_id, 'medicine_name': m.medicine_name,
             'supplier_id': p.supplier_id, 'supplier_name': d.supplier_name,
             'purchased_quantity': p.purchased_quantity, 'total_amt': p.total_amt} ORDER BY p.purchase_id) AS lines
FROM purchase_sessions s
JOIN customer_accounts c ON c.customer_id = s.customer_id
JOIN purchases p ON p.customer_id = s.customer_id AND p.purchase_time = s.purchase_time
JOIN medicines m ON m.medicine_id = p.medicine_id
LEFT JOIN distributors d ON d.supplier_id = p.supplier_id
GROUP BY s.purchase_session_id, s.customer_id, c.customer_name, s.purchase_time
"""
