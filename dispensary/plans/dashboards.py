"""Scheduled dashboard refreshes: every figure of a page, for all users at once.

Each refresh is a set of independent lazy plans over the same tables. The
refresh writes each report to its own folder; the combined view returns every
report row as JSON text tagged with its report name (and customer for the
per-customer dashboard), which is what a page cache would store.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.operators import billing, catalog, customers, orders
from dispensary.sources.tables import Tables, tables_of


def home_reports(db: Tables, as_of: dt.date = catalog.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return {
        "table_counts": customers.table_counts(db),
        "top_sellers": catalog.top_sellers(db),
        "testimonials": customers.testimonials(db),
        "signup_series": customers.signup_series(db, as_of=as_of),
        "new_customers": customers.new_customers(db, as_of=as_of),
    }


def admin_reports(db: Tables, as_of: dt.date = catalog.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return {
        "inventory_levels": catalog.inventory_levels(db),
        "sellable_by_supplier": catalog.sellable_by_supplier(db, as_of=as_of),
        "total_income": customers.total_income(db),
        "admin_income": billing.admin_income(db),
        "open_carts": orders.open_carts(db),
        "session_history": orders.session_history(db),
        "invoice_register": billing.invoice_register(db),
        "payment_register": customers.payment_register(db),
        "customer_directory": customers.customer_directory(db),
        "supplier_directory": supplier_directory(db),
    }


def customer_reports(db: Tables, as_of: dt.date = catalog.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Per-customer reports keyed by customer_id (the catalogue is shared by all)."""
    return {
        "account": customers.customer_account_pages(db),
        "sellable_catalog": catalog.sellable_catalog(db, as_of=as_of).withColumn(
            "customer_id", F.lit(None).cast("bigint")
        ),
        "cart": orders.cart_lines(db),
        "invoices": billing.invoice_register(db),
        "pending_invoices": billing.pending_invoices(db),
    }


def supplier_directory(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One row per supplier with its address ids and stocked medicines with quantities."""
    db = tables_of(db, root)
    stocked = (
        db.stocks.join(db.medicines.select("medicine_id", "medicine_name"), "medicine_id", "inner")
        .groupBy("supplier_id")
        .agg(F.array_sort(F.collect_list(F.struct("medicine_id", "medicine_name", "stock_quantity"))).alias("_medicines"))
    )
    empty = F.array().cast("array<struct<medicine_id:bigint,medicine_name:string,stock_quantity:int>>")
    return (
        db.distributors.join(stocked, "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "supplier_email",
            "supplier_ph_no",
            F.array_sort(F.transform("addresses", lambda a: a["supplier_address_id"])).alias("address_ids"),
            F.coalesce("_medicines", empty).alias("medicines"),
        )
        .withColumn("medicine_count", F.size("medicines"))
    )


def as_json_rows(reports: dict[str, DataFrame], keyed: bool = False) -> DataFrame:
    out = None
    for name, df in reports.items():
        cols = [F.lit(name).alias("report")]
        if keyed:
            cols.append(
                (F.col("customer_id") if "customer_id" in df.columns else F.lit(None)).cast("bigint").alias("customer_id")
            )
        cols.append(F.to_json(F.struct(*df.columns)).alias("row"))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def write_reports(reports: dict[str, DataFrame], out: str) -> None:
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))


def home_dashboard_refresh(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Home page figures: counts, top sellers, testimonials, sign-ups, new customers."""
    return as_json_rows(home_reports(tables_of(db, root)))


def admin_dashboard_refresh(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """All admin reports: inventory, sellable stock, income, carts, sessions, invoices, directories."""
    return as_json_rows(admin_reports(billing.with_ledger(tables_of(db, root))))


def customer_dashboard_refresh(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every customer's dashboard reports, keyed by customer."""
    return as_json_rows(customer_reports(billing.with_ledger(tables_of(db, root))), keyed=True)
