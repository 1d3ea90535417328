"""Data-quality checks: required fields, domain rules, unique keys, references.

Each check is one pass over a table that emits one row per broken rule, so
checks of different tables run as independent scans and union at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.parts import dealt, tasks_for
from dispensary.sources.requests import field, requests
from dispensary.sources.tables import Tables, tables_of

# Allowed values of the pharmacy schema's enumerated columns.
ADDRESS_TYPES = ["Home", "Work", "Other"]
MEDICINE_TYPES = ["Tablet", "Syrup", "Capsule", "Injection", "Ointment"]
PAYMENT_METHODS = ["creditCard", "debitCard", "cash", "upi"]

# Required fields of each change request path.
REQUIRED_FIELDS = {
    "/register": ["name", "email", "phone"],
    "/admin/customers/edit": ["customer_id", "name", "email", "phone", "balance"],
    "/admin/medicines/add": [
        "medicine_name",
        "medicine_composition",
        "medicine_price",
        "medicine_type",
        "medicine_expiry_date",
    ],
    "/admin/medicines/edit": [
        "medicine_id",
        "medicine_name",
        "medicine_composition",
        "medicine_price",
        "medicine_type",
        "medicine_expiry_date",
    ],
    "/admin/suppliers/add": [
        "supplier_name",
        "supplier_email",
        "supplier_ph_no",
        "street",
        "city",
        "state",
        "zip_code",
    ],
    "/admin/stock/receive": ["medicine_id", "supplier_id", "quantity"],
    "/customer/feedback/add": ["customer_id", "rating", "feedback_text"],
    "/customer/cart/add": ["customer_id", "medicine_id", "quantity"],
    "/admin/purchases/add": ["customer_id", "medicine_id", "quantity", "supplier_id"],
}


def missing_fields(names: list[str]) -> Column:
    """Sorted names of the fields that are absent, NULL or empty."""
    flags = [F.when(field(n).isNull() | (field(n) == ""), F.lit(n)) for n in names]
    return F.array_sort(F.array_compact(F.array(*flags)))


def check_required(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Requests lacking a required field, with the sorted missing field names."""
    db = tables_of(db, root)
    rows = requests(db, REQUIRED_FIELDS)
    missing = F.lit(None).cast("array<string>")
    for path, names in REQUIRED_FIELDS.items():
        missing = F.when(F.col("path") == path, missing_fields(names)).otherwise(missing)
    return (
        rows.select("seq", "path", missing.alias("missing"))
        .where(F.size("missing") > 0)
    )


def screen_expired(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Medicine-add requests with a bad or past expiry date (the request day itself passes)."""
    db = tables_of(db, root)
    rows = requests(db, ["/admin/medicines/add"])
    return rows.select(
        "seq",
        parse_day(F.trim(field("medicine_expiry_date"))).alias("expiry"),
        F.to_date("ts").alias("request_day"),
    ).withColumn(
        "status",
        F.when(F.col("expiry").isNull(), "bad_date")
        .when(F.col("expiry") < F.col("request_day"), "expired")
        .otherwise("ok"),
    )


def parse_day(text: Column) -> Column:
    """A 'yyyy-MM-dd' date, NULL when the text is not one."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")


def _row_id(table: str, df: DataFrame) -> Column:
    if table == "stocks":
        return F.concat_ws("/", F.col("medicine_id").cast("string"), F.col("supplier_id").cast("string"))
    return F.col(df.columns[0]).cast("string")


def _longer(col: str, n: int) -> Column:
    return F.coalesce(F.char_length(col) > n, F.lit(False))


def domain_rules(table: str) -> list[tuple[str, Column]]:
    """(reason, broken) pairs of a table's column rules."""
    c = F.col
    if table == "customer_accounts":
        return [
            ("name_missing", c("customer_name").isNull() | (c("customer_name") == "")),
            ("name_length", _longer("customer_name", 20)),
            ("email_missing", c("customer_email").isNull()),
            ("email_length", _longer("customer_email", 50)),
            ("phone_missing", c("customer_ph_no").isNull()),
            ("phone_length", _longer("customer_ph_no", 15)),
        ]
    if table == "customer_addresses":
        return [
            ("address_type", c("address_type").isNotNull() & ~c("address_type").isin(ADDRESS_TYPES)),
            (
                "address_length",
                _longer("street", 100) | _longer("city", 50) | _longer("state", 50) | _longer("zip_code", 10),
            ),
        ]
    if table == "feedbacks":
        return [("rating", c("rating").isNull() | ~c("rating").between(1, 5))]
    if table == "medicines":
        return [
            ("name_length", _longer("medicine_name", 50)),
            ("composition_length", _longer("medicine_composition", 100)),
            ("price", c("medicine_price").isNull() | (c("medicine_price") < 0)),
            ("medicine_type", F.coalesce(~c("medicine_type").isin(MEDICINE_TYPES), F.lit(True))),
        ]
    if table == "distributors":
        return [
            ("name_length", c("supplier_name").isNull() | _longer("supplier_name", 50)),
            ("phone_missing", c("supplier_ph_no").isNull()),
        ]
    if table == "stocks":
        return [("stock", c("stock_quantity").isNull() | (c("stock_quantity") < 0))]
    if table == "purchases":
        return [("quantity", c("purchased_quantity").isNull() | (c("purchased_quantity") < 1))]
    if table == "payments":
        return [
            ("payment_method", c("payment_method").isNotNull() & ~c("payment_method").isin(PAYMENT_METHODS))
        ]
    return []


DOMAIN_TABLES = [
    "customer_accounts",
    "customer_addresses",
    "feedbacks",
    "medicines",
    "distributors",
    "stocks",
    "purchases",
    "payments",
]


def broken_rules(table: str, df: DataFrame) -> Column:
    """Array of the reasons a row breaks (empty when clean)."""
    rules = domain_rules(table)
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in rules]))


def check_domains(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One row per stored row and column rule it breaks."""
    db = tables_of(db, root)
    out = None
    for table in DOMAIN_TABLES:
        df = db[table]
        part = df.select(
            F.lit(table).alias("table_name"),
            _row_id(table, df).alias("row_id"),
            F.explode(broken_rules(table, df)).alias("reason"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Foreign keys: child table, column, parent table, parent column.
REFERENCES = [
    ("customer_addresses", "customer_id", "customer_accounts", "customer_id"),
    ("feedbacks", "customer_id", "customer_accounts", "customer_id"),
    ("purchases", "customer_id", "customer_accounts", "customer_id"),
    ("purchase_sessions", "customer_id", "customer_accounts", "customer_id"),
    ("payments", "customer_id", "customer_accounts", "customer_id"),
    ("stocks", "medicine_id", "medicines", "medicine_id"),
    ("purchases", "medicine_id", "medicines", "medicine_id"),
    ("stocks", "supplier_id", "distributors", "supplier_id"),
    ("purchases", "supplier_id", "distributors", "supplier_id"),
    ("invoices", "purchase_session_id", "purchase_sessions", "purchase_session_id"),
    ("invoices", "payment_id", "payments", "payment_id"),
    ("invoices", "admin_username", "admins", "admin_username"),
]


def check_references(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Rows whose non-NULL foreign key names no parent row."""
    db = tables_of(db, root)
    out = None
    for child, col, parent, parent_col in REFERENCES:
        df = db[child]
        keys = db[parent].select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
        part = (
            df.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
            .select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("fk_column"),
                _row_id(child, df).alias("row_id"),
                F.col(col).cast("string").alias("value"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS fk_column,
       {"medicine_id::VARCHAR || '/' || supplier_id::VARCHAR" if child == "stocks" else
        {"customer_addresses": "customer_address_id", "feedbacks": "feedback_id", "purchases": "purchase_id",
         "purchase_sessions": "purchase_session_id", "payments": "payment_id", "invoices": "invoice_no"}[child]
        + "::VARCHAR"} AS row_id,
       {col}::VARCHAR AS value
FROM {child} c WHERE {col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{col})"""
    for child, col, parent, parent_col in REFERENCES
)


def unique_keys(table: str, df: DataFrame) -> list[tuple[str, list[Column]]]:
    """(key_name, parts) of a table's primary and unique keys; text parts as compared."""
    c = F.col
    if table == "stocks":
        keys = [("id", [c("medicine_id"), c("supplier_id")])]
    else:
        keys = [("id", [c(df.columns[0])])]
    if table == "customer_accounts":
        keys += [("email", [F.lower("customer_email")]), ("phone", [c("customer_ph_no")])]
    if table == "medicines":
        keys += [("name_composition", [F.lower("medicine_name"), F.lower("medicine_composition")])]
    if table == "distributors":
        keys += [("email", [F.lower("supplier_email")]), ("phone", [c("supplier_ph_no")])]
    return keys


UNIQUE_TABLES = [
    "customer_accounts",
    "customer_addresses",
    "feedbacks",
    "medicines",
    "distributors",
    "stocks",
    "purchases",
    "purchase_sessions",
    "invoices",
    "payments",
    "admins",
]


def check_unique(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Key values held by more than one row, per primary and unique key."""
    db = tables_of(db, root)
    out = None
    for table in UNIQUE_TABLES:
        df = db[table]
        tasks = tasks_for(df.count())
        for key_name, parts in unique_keys(table, df):
            present = F.lit(True)
            for p in parts:
                present = present & p.isNotNull()
            values = df.where(present).select(F.concat_ws("|", *[p.cast("string") for p in parts]).alias("key_value"))
            # Hardly a value repeats, so counting before the rows are dealt out would only fill memory.
            part = (
                dealt(values, tasks, "key_value")
                .groupBy("key_value")
                .agg(F.count("*").alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(key_name).alias("key_name"),
                    "key_value",
                    "occurrences",
                )
            )
            out = part if out is None else out.unionByName(part)
    return out


def check_unique_sql() -> str:
    parts = []
    first = {
        "customer_accounts": "customer_id",
        "customer_addresses": "customer_address_id",
        "feedbacks": "feedback_id",
        "medicines": "medicine_id",
        "distributors": "supplier_id",
        "purchases": "purchase_id",
        "purchase_sessions": "purchase_session_id",
        "invoices": "invoice_no",
        "payments": "payment_id",
        "admins": "admin_username",
    }
    keys = [(t, "id", [f"{c}::VARCHAR"], [c]) for t, c in first.items()]
    keys.append(("stocks", "id", ["medicine_id::VARCHAR", "supplier_id::VARCHAR"], ["medicine_id", "supplier_id"]))
    keys += [
        ("customer_accounts", "email", ["lower(customer_email)"], ["customer_email"]),
        ("customer_accounts", "phone", ["customer_ph_no"], ["customer_ph_no"]),
        ("medicines", "name_composition", ["lower(medicine_name)", "lower(medicine_composition)"],
         ["medicine_name", "medicine_composition"]),
        ("distributors", "email", ["lower(supplier_email)"], ["supplier_email"]),
        ("distributors", "phone", ["supplier_ph_no"], ["supplier_ph_no"]),
    ]
    for table, name, exprs, cols in keys:
        value = " || '|' || ".join(exprs)
        where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS key_name, {value} AS key_value, COUNT(*) AS occurrences "
            f"FROM {table} WHERE {where} GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"
        )
    return " UNION ALL ".join(parts)


CHECK_UNIQUE_SQL = check_unique_sql()


CHECK_DOMAINS_SQL = """
WITH r AS (
  SELECT 'customer_accounts' AS table_name, customer_id::VARCHAR AS row_id, UNNEST([
    CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'name_missing' END,
    CASE WHEN length(customer_name) > 20 THEN 'name_length' END,
    CASE WHEN customer_email IS NULL THEN 'email_missing' END,
    CASE WHEN length(customer_email) > 50 THEN 'email_length' END,
    CASE WHEN customer_ph_no IS NULL THEN 'phone_missing' END,
    CASE WHEN length(customer_ph_no) > 15 THEN 'phone_length' END]) AS reason FROM customer_accounts
  UNION ALL
  SELECT 'customer_addresses', customer_address_id::VARCHAR, UNNEST([
    CASE WHEN address_type IS NOT NULL AND address_type NOT IN ('Home', 'Work', 'Other') THEN 'address_type' END,
    CASE WHEN length(street) > 100 OR length(city) > 50 OR length(state) > 50 OR length(zip_code) > 10
         THEN 'address_length' END]) FROM customer_addresses
  UNION ALL
  SELECT 'feedbacks', feedback_id::VARCHAR,
         CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'rating' END FROM feedbacks
  UNION ALL
  SELECT 'medicines', medicine_id::VARCHAR, UNNEST([
    CASE WHEN length(medicine_name) > 50 THEN 'name_length' END,
    CASE WHEN length(medicine_composition) > 100 THEN 'composition_length' END,
    CASE WHEN medicine_price IS NULL OR medicine_price < 0 THEN 'price' END,
    CASE WHEN medicine_type IS NULL OR medicine_type NOT IN ('Tablet', 'Syrup', 'Capsule', 'Injection', 'Ointment')
         THEN 'medicine_type' END]) FROM medicines
  UNION ALL
  SELECT 'distributors', supplier_id::VARCHAR, UNNEST([
    CASE WHEN supplier_name IS NULL OR length(supplier_name) > 50 THEN 'name_length' END,
    CASE WHEN supplier_ph_no IS NULL THEN 'phone_missing' END]) FROM distributors
  UNION ALL
  SELECT 'stocks', medicine_id::VARCHAR || '/' || supplier_id::VARCHAR,
         CASE WHEN stock_quantity IS NULL OR stock_quantity < 0 THEN 'stock' END FROM stocks
  UNION ALL
  SELECT 'purchases', purchase_id::VARCHAR,
         CASE WHEN purchased_quantity IS NULL OR purchased_quantity < 1 THEN 'quantity' END FROM purchases
  UNION ALL
  SELECT 'payments', payment_id::VARCHAR,
         CASE WHEN payment_method IS NOT NULL AND payment_method NOT IN ('creditCard', 'debitCard', 'cash', 'upi')
              THEN 'payment_method' END FROM payments)
SELECT table_name, row_id, reason FROM r WHERE reason IS NOT NULL
"""
