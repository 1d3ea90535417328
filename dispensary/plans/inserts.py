"""Rows that the request log inserts, and which of their values come from the schema and not from the request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.functions.storage import run_folder
from dispensary.functions.text import timestamp_text
from dispensary.operators.accounts import change_feedback_change, register_customers_change
from dispensary.operators.billing import with_ledger
from dispensary.operators.invoice_changes import issue_invoices_change, pay_sessions_change
from dispensary.operators.purchase_changes import place_purchases_change
from dispensary.sources.requests import as_money, field, requests
from dispensary.sources.tables import Tables, tables_of

#: The requests that insert rows, how they are applied, and the key column of each table that gets a row.
INSERTS = [
    (["/register"], register_customers_change, {"customer_accounts": "customer_id"}),
    (["/customer/feedback/add"], change_feedback_change, {"feedbacks": "feedback_id"}),
    (["/customer/cart/add", "/admin/purchases/add"], place_purchases_change, {"purchases": "purchase_id"}),
    (["/admin/invoices/issue"], issue_invoices_change, {"invoices": "invoice_no"}),
    (["/customer/pay"], pay_sessions_change, {"payments": "payment_id", "invoices": "invoice_no"}),
]


def supplied_values(table: str) -> dict[str, Column]:
    """The values as text that the schema gives to a new row of a table.

    Times are those of the request. The discount is null where the request gave one.
    """
    now, zero = timestamp_text("ts"), F.lit("0.00")
    given = F.coalesce(field("discount") != "", F.lit(False)) & (F.col("path") == "/admin/invoices/issue")
    # An online payment is taken off the balance at once; the net total is what was due before it.
    paid = F.when(F.col("path") == "/customer/pay", as_money(field("amount"))).otherwise(F.lit(0))
    columns = {
        "customer_accounts": {"customer_created_at": now, "customer_balance_amt": zero},
        "feedbacks": {"feedback_date": now},
        "purchases": {"purchase_time": now},
        "payments": {"payment_time": now},
        "invoices": {
            "invoice_time": now,
            "discount": F.when(~given, zero),
            "net_total": (F.col("curr_balance") + paid).cast("decimal(18,2)").cast("string"),
        },
    }
    return columns[table]


def inserted_row_defaults(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One row for each value that the schema supplied to a row inserted by the log: seq, table_name, column_name and value.

    Each kind of request is applied alone to the stored tables. The inserted rows themselves are written to a fresh run folder.
    """
    db = with_ledger(tables_of(db, root))
    out, supplied = run_folder(db.spark, "inserted_rows"), []
    for paths, apply, keys in INSERTS:
        change = apply(db)
        accepted = change.result.where("outcome = 'ok'").join(requests(db, paths), "seq")
        accepted = stable(accepted)
        for table, key in keys.items():
            folder = f"{out}/{paths[0].strip('/').replace('/', '-')}/{table}.parquet"
            change.tables[table].join(accepted.select("seq", key), key).write.parquet(folder)
            values = [
                F.struct(F.lit(name).alias("column_name"), value.alias("value"), (F.lit(name) != "discount").alias("always"))
                for name, value in supplied_values(table).items()
            ]
            supplied.append(accepted.select("seq", F.lit(table).alias("table_name"), F.inline(F.array(*values))))
    rows = reduce(DataFrame.unionByName, supplied)
    return rows.where("always or value is not null").drop("always")
