"""Multi-step jobs: exports, table writes, and replays of the request log.

Chained change steps hand tables to each other through written Parquet
folders, which cuts the lineage between steps (a retried task never re-runs
earlier steps) and leaves every intermediate version on shared storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.text import or_na, timestamp_text
from dispensary.operators import accounts, bookkeeping, catalog_changes, edits, invoice_changes, line_edits, purchase_changes
from dispensary.operators.billing import append_notices, balance_ledger, customer_balances, invoice_notices, ledger
from dispensary.operators.changes import Change, write_change
from dispensary.operators.orders import session_totals
from dispensary.operators.stock import allocation
from dispensary.sources.requests import decode_change_requests, write_decoded
from dispensary.sources.tables import SCHEMAS, TABLE_NAMES, Tables, check_schema, load_table, tables_of
from dispensary.functions.storage import run_folder

# Most addresses printed on a customer card.
CARD_ADDRESS_CAP = 5


def customer_cards(db: "Tables | SparkSession", root: str | None = None, *, max_addresses: int = CARD_ADDRESS_CAP) -> DataFrame:
    """One identity-card record per customer: fallback text, first addresses, QR text."""
    db = tables_of(db, root)
    parts = ["address_type", "street", "city", "state", "zip_code"]
    line = F.concat_ws(" | ", *[or_na(F.col(p)) for p in parts])
    addresses = db.customer_addresses.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("customer_address_id", line.alias("text")))).alias("_addresses")
    )
    def raw(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    qr = F.concat(
        F.lit("Customer ID: "), raw("customer_id"),
        F.lit("\nName: "), raw("customer_name"),
        F.lit("\nPhone: "), raw("customer_ph_no"),
        F.lit("\nEmail: "), raw("customer_email"),
    )
    return db.customer_accounts.join(addresses, "customer_id", "left").select(
        "customer_id",
        or_na("customer_name").alias("name"),
        or_na("customer_email").alias("email"),
        or_na("customer_ph_no").alias("phone"),
        or_na(timestamp_text("customer_created_at")).alias("created_at"),
        F.coalesce(
            F.transform(F.slice("_addresses", 1, max_addresses), lambda a: a["text"]),
            F.array().cast("array<string>"),
        ).alias("addresses"),
        qr.alias("qr_text"),
    )


def export_customer_cards(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Write one JSON document per customer card to a fresh export folder and return the cards."""
    db = tables_of(db, root)
    out = os.path.join(run_folder(db.spark, "customer_cards"), "cards")
    customer_cards(db).write.json(out)
    return db.spark.read.schema(customer_cards(db).schema).json(out)


def export_invoice_documents(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Write one JSON document per printable invoice to a fresh export folder, compressed, and return them."""
    from dispensary.operators.billing import invoice_documents

    db = tables_of(db, root)
    docs = invoice_documents(db)
    out = os.path.join(run_folder(db.spark, "invoice_documents"), "documents")
    docs.write.json(out, compression="gzip")
    return db.spark.read.schema(docs.schema).json(out)


# Column defaults filled on inserted rows, and the clock column each table stamps.
DEFAULTS = {
    "customer_accounts": {"customer_balance_amt": (0, "decimal(10,2)")},
    "invoices": {"discount": (0, "decimal(10,2)")},
}
STAMPS = {
    "customer_accounts": "customer_created_at",
    "feedbacks": "feedback_date",
    "purchases": "purchase_time",
    "payments": "payment_time",
    "invoices": "invoice_time",
}


def fill_defaults(name: str, after: DataFrame, before: DataFrame | None, now) -> DataFrame:
    """Rows of ``after`` whose key is not in ``before`` get column defaults where NULL."""
    key = after.columns[0] if name != "stocks" else None
    if key is None or before is None or (name not in DEFAULTS and name not in STAMPS):
        return after
    old = before.select(F.col(key)).withColumn("_existing", F.lit(True))
    marked = after.join(old, key, "left")
    fills = {c: F.lit(v).cast(t) for c, (v, t) in DEFAULTS.get(name, {}).items()}
    if name in STAMPS and now is not None:
        fills[STAMPS[name]] = F.lit(now).cast("timestamp")
    return marked.select(
        *[
            F.when(F.col("_existing").isNull(), F.coalesce(F.col(c), fills[c])).otherwise(F.col(c)).alias(c)
            if c in fills
            else F.col(c)
            for c in after.columns
        ]
    )


def write_tables(
    tables: Mapping[str, DataFrame],
    out: str,
    *,
    before: Mapping[str, DataFrame] | None = None,
    now=None,
) -> None:
    """Persist changed tables to a new folder, with defaults on inserted rows.

    Invoices are written with their generated ``net_total`` (from the ledger).
    """
    for name, df in tables.items():
        df = fill_defaults(name, df, before.get(name) if before else None, now)
        if name == "invoices":
            spark = df.sparkSession
            db = Tables(spark, None, {**(before or {}), **tables, "invoices": df})
            try:
                nets = ledger(db).select("invoice_no", "net_total")
                df = df.join(nets, "invoice_no", "left")
            except KeyError:
                pass
        df.write.mode("errorifexists").parquet(os.path.join(out, f"{name}.parquet"))


def write_tables_job(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Write every table of a folder to a fresh version folder; returns rows written per table."""
    db = tables_of(db, root)
    out = run_folder(db.spark, "write_tables")
    write_tables({name: db[name] for name in TABLE_NAMES}, out, before={name: db[name] for name in TABLE_NAMES})
    rows = [(name, db.spark.read.parquet(os.path.join(out, f"{name}.parquet")).count()) for name in TABLE_NAMES]
    return db.spark.createDataFrame(rows, "table_name string, rows bigint")


def _materialize(db: Tables, change: Change, folder: str) -> Tables:
    """Write a step's changed tables and continue from the written copies.

    Each frame's schema is checked before it is written, so the copies are read
    back without reading their footers again.
    """
    replaced = {}
    for name, df in change.tables.items():
        path = os.path.join(folder, f"{name}.parquet")
        out = df.select(*SCHEMAS[name].fieldNames())
        check_schema(name, out.schema)
        out.write.mode("errorifexists").parquet(path)
        replaced[name] = load_table(db.spark, folder, name, verify=False)
    return db.replace(**replaced)


Step = tuple[str, Callable[[Tables], Change]]

ORDER_TO_INVOICE: list[Step] = [
    ("place_purchases", purchase_changes.place_purchases_change),
    ("checkout", purchase_changes.checkout_change),
    ("keep_books", partial(bookkeeping.keep_books_change, paths=[bookkeeping.ISSUE, bookkeeping.PAY, bookkeeping.SETTLE])),
]

REPLAY: list[Step] = [
    ("register_customers", accounts.register_customers_change),
    ("patch_customers", edits.patch_customers_change),
    ("change_customer_addresses", accounts.change_customer_addresses_change),
    ("change_feedback", accounts.change_feedback_change),
    ("add_medicines", catalog_changes.add_medicines_change),
    ("edit_medicines", edits.edit_medicines_change),
    ("change_suppliers", edits.change_suppliers_change),
    ("change_supplier_addresses", catalog_changes.change_supplier_addresses_change),
    ("receive_stock", purchase_changes.receive_stock_change),
    ("set_stock", purchase_changes.set_stock_change),
    ("place_purchases", purchase_changes.place_purchases_change),
    ("edit_purchases", line_edits.edit_purchases_change),
    ("delete_purchases", purchase_changes.delete_purchases_change),
    ("checkout", purchase_changes.checkout_change),
    ("merge_sessions", purchase_changes.merge_sessions_change),
    ("split_lines", purchase_changes.split_lines_change),
    ("delete_sessions", purchase_changes.delete_sessions_change),
    ("keep_books", bookkeeping.keep_books_change),
    ("reassign_invoices", invoice_changes.reassign_invoices_change),
    ("delete_medicines", catalog_changes.delete_medicines_change),
    ("delete_suppliers", catalog_changes.delete_suppliers_change),
    ("delete_customers", accounts.delete_customers_change),
]


def run_steps(db: Tables, steps: list[Step], folder: str) -> tuple[DataFrame, Tables]:
    """Apply change steps one after another, each on the tables the previous one wrote.

    Each step applies its own kinds of request in log order. Balances are opening balances until the one step
    that keeps the books, so no invoice counts twice. Returns every request's outcome tagged with its step, read
    back from the written copy, and the tables after the last step.
    """
    outcomes = None
    for i, (name, step) in enumerate(steps):
        change = step(db)
        step_folder = os.path.join(folder, f"{i:02d}-{name}")
        result_path = os.path.join(step_folder, "_outcomes")
        tag = F.col("step") if "step" in change.result.columns else F.lit(name)
        change.result.select("seq", tag.alias("step"), "outcome").write.parquet(result_path)
        db = _materialize(db, change, step_folder)
        part = db.spark.read.parquet(result_path)
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    return outcomes, db


def order_to_invoice_run(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Cart requests to priced lines, sessions, invoices, payments and balances, as new table versions.

    Returns the number of requests per step and outcome.
    """
    db = tables_of(db, root)
    outcomes, _ = run_steps(db, ORDER_TO_INVOICE, run_folder(db.spark, "order_to_invoice"))
    return outcomes.groupBy("step", "outcome").agg(F.count("*").alias("requests"))


def replay_change_requests(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Apply every kind of change request of the log, step by step, and write a new version of every table.

    Requests of one step apply in log order; the steps follow each other. Returns the reject list, undecodable requests included.
    """
    db = tables_of(db, root)
    folder = run_folder(db.spark, "replay")
    outcomes, after = run_steps(db, REPLAY, folder)
    for name in TABLE_NAMES:
        if name != "activity_log":
            after[name].write.parquet(os.path.join(folder, "tables", f"{name}.parquet"))
    malformed = decode_change_requests(db).where("status <> 'ok'").select("seq", F.lit("decode").alias("step"), F.col("status").alias("outcome"))
    return outcomes.where(F.col("outcome") != "ok").unionByName(malformed)


def write_ledger_tables(db: "Tables | SparkSession", out: str, root: str | None = None) -> DataFrame:
    """Write the ledger, invoices with its four balance columns, and customers with their closing balance.

    Returns the ledger as written. Customers without an invoice keep their stored balance.
    """
    db = tables_of(db, root)
    rows = balance_ledger(db)
    rows.write.parquet(os.path.join(out, "ledger.parquet"))
    rows = db.spark.read.schema(rows.schema).parquet(os.path.join(out, "ledger.parquet"))
    db.invoices.join(rows.drop("customer_id"), "invoice_no", "left").write.parquet(os.path.join(out, "invoices.parquet"))
    last = rows.groupBy("customer_id").agg(F.struct(F.max_by("curr_balance", "invoice_no").alias("balance")).alias("last"))
    write_accounts(db, last, F.when(F.col("last").isNull(), F.col("customer_balance_amt")).otherwise(F.col("last.balance")), out)
    return rows


def write_accounts(db: Tables, balances: DataFrame, balance: Column, out: str) -> None:
    """Write customer_accounts with ``balance`` computed from the columns of ``balances`` (by customer_id)."""
    accounts = db.customer_accounts
    # A balance too large for the stored column is null there; the exact ones are written beside the table.
    exact = accounts.join(balances, "customer_id", "left").withColumn("exact", balance.cast("decimal(18,2)"))
    stored = exact.withColumn("customer_balance_amt", F.col("exact").try_cast("decimal(10,2)")).select(*accounts.columns)
    stored.write.parquet(os.path.join(out, "customer_accounts.parquet"))
    exact.select("customer_id", F.col("exact").alias("balance")).write.parquet(os.path.join(out, "customer_accounts_figures.parquet"))


def balance_ledger_run(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Recompute the ledger and write it with the invoices and customers it changes to a fresh run folder."""
    db = tables_of(db, root)
    return write_ledger_tables(db, run_folder(db.spark, "balance_ledger"))


def customer_balances_run(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every customer's current balance, also written into a new version of the customer table."""
    db = tables_of(db, root)
    out = run_folder(db.spark, "customer_balances")
    found = customer_balances(db)
    found.write.parquet(os.path.join(out, "balances.parquet"))
    found = db.spark.read.schema(found.schema).parquet(os.path.join(out, "balances.parquet"))
    write_accounts(db, found.select("customer_id", "balance"), F.col("balance"), out)
    return found


def session_totals_run(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Write the session table with every session's amount to a fresh run folder and return it."""
    db = tables_of(db, root)
    path = os.path.join(run_folder(db.spark, "session_totals"), "purchase_sessions.parquet")
    totals = session_totals(db)
    totals.write.parquet(path)
    return db.spark.read.schema(totals.schema).parquet(path)


def decode_requests_run(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Write decoded requests by path, and malformed ones to a reject folder; returns both."""
    db = tables_of(db, root)
    out = run_folder(db.spark, "decode_change_requests")
    decoded = decode_change_requests(db)
    folders = [os.path.join(out, name) for name in ("requests", "rejects")]
    write_decoded(decoded, *folders)
    good, bad = (db.spark.read.schema(decoded.schema).parquet(folder).select(*decoded.columns) for folder in folders)
    return good.unionByName(bad)


def write_allocation(db: "Tables | SparkSession", out: str, root: str | None = None) -> DataFrame:
    """Write every line's allocation decision and the closing stock per medicine and supplier; returns the decisions."""
    decisions, closing = allocation(tables_of(db, root))
    decisions.write.parquet(os.path.join(out, "allocation.parquet"))
    closing.write.parquet(os.path.join(out, "stocks.parquet"))
    return decisions.sparkSession.read.schema(decisions.schema).parquet(os.path.join(out, "allocation.parquet"))


def allocate_stock_run(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Decide every purchase line against the opening stock and write the decisions and the closing stock."""
    db = tables_of(db, root)
    return write_allocation(db, run_folder(db.spark, "allocate_stock"))


def invoice_notices_run(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Append the notices of all invoices to the outbox of a fresh run folder and return the outbox."""
    db = tables_of(db, root)
    path = os.path.join(run_folder(db.spark, "invoice_notices"), "outbox.parquet")
    notices = invoice_notices(db)
    append_notices(notices, path)
    return db.spark.read.schema(notices.schema).parquet(path)
