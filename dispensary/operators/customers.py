"""Customer views: directory, spend, contacts, sign-ups, testimonials, payments.

Child tables (addresses, feedback, payments) are each aggregated to one row per
customer before they are joined, so a customer with many children never
multiplies another child list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.operators.catalog import CUSTOMER_FALLBACK_IMAGE, image_uri
from dispensary.sources.tables import Tables, tables_of

DEFAULT_AS_OF = dt.date(2025, 12, 31)
SPEND_TYPE = T.DecimalType(20, 2)


def _as_date(value: "dt.date | str") -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def spend_per_customer(payments: DataFrame) -> DataFrame:
    return payments.groupBy("customer_id").agg(F.sum("payment_amt").alias("spend"))


def customer_spend(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Total paid per customer, 0 when nothing; payments of unknown customers ignored."""
    db = tables_of(db, root)
    return (
        db.customer_accounts.select("customer_id")
        .join(spend_per_customer(db.payments), "customer_id", "left")
        .select("customer_id", F.coalesce("spend", F.lit(0).cast(SPEND_TYPE)).alias("spend"))
    )


CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, COALESCE(SUM(p.payment_amt), 0)::DECIMAL(20,2) AS spend
FROM customer_accounts c LEFT JOIN payments p USING (customer_id)
GROUP BY c.customer_id
"""


def total_income(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Sum of all payment amounts, 0 when there is none."""
    db = tables_of(db, root)
    return db.payments.agg(
        F.coalesce(F.sum("payment_amt"), F.lit(0).cast(SPEND_TYPE)).alias("total_income")
    )


TOTAL_INCOME_SQL = """
SELECT COALESCE(SUM(payment_amt), 0)::DECIMAL(20,2) AS total_income FROM payments
"""


def ids_per_customer(df: DataFrame, id_col: str, alias: str) -> DataFrame:
    """Ascending child ids per customer."""
    return df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.array_sort(F.collect_list(id_col)).alias(alias)
    )


def _empty_if_null(col: str):
    return F.coalesce(F.col(col), F.array().cast(T.ArrayType(T.LongType())))


def customer_directory(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One row per customer with balance, spend, address ids and feedback ids."""
    db = tables_of(db, root)
    addresses = ids_per_customer(db.customer_addresses, "customer_address_id", "address_ids")
    feedback = ids_per_customer(db.feedbacks, "feedback_id", "feedback_ids")
    return (
        db.customer_accounts.select(
            "customer_id", "customer_name", "customer_email", "customer_ph_no", "customer_balance_amt"
        )
        .join(spend_per_customer(db.payments), "customer_id", "left")
        .join(addresses, "customer_id", "left")
        .join(feedback, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "customer_email",
            "customer_ph_no",
            "customer_balance_amt",
            F.coalesce("spend", F.lit(0).cast(SPEND_TYPE)).alias("spend"),
            _empty_if_null("address_ids").alias("address_ids"),
            _empty_if_null("feedback_ids").alias("feedback_ids"),
        )
        .withColumn("address_count", F.size("address_ids"))
        .withColumn("feedback_count", F.size("feedback_ids"))
    )


CUSTOMER_DIRECTORY_SQL = """
SELECT c.customer_id, c.customer_name, c.customer_email, c.customer_ph_no, c.customer_balance_amt,
       COALESCE((SELECT SUM(payment_amt) FROM payments p WHERE p.customer_id = c.customer_id), 0)::DECIMAL(20,2) AS spend,
       COALESCE((SELECT list(customer_address_id ORDER BY customer_address_id) FROM customer_addresses a
                 WHERE a.customer_id = c.customer_id), []::BIGINT[]) AS address_ids,
       COALESCE((SELECT list(feedback_id ORDER BY feedback_id) FROM feedbacks f
                 WHERE f.customer_id = c.customer_id), []::BIGINT[]) AS feedback_ids,
       (SELECT COUNT(*) FROM customer_addresses a WHERE a.customer_id = c.customer_id)::INTEGER AS address_count,
       (SELECT COUNT(*) FROM feedbacks f WHERE f.customer_id = c.customer_id)::INTEGER AS feedback_count
FROM customer_accounts c
"""


def rows_per_customer(df: DataFrame, columns: list[str], alias: str) -> DataFrame:
    """Child rows per customer as structs, by their first column."""
    rows = F.array_sort(F.collect_list(F.struct(*columns)))
    return df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(rows.alias(alias))


def customer_account_pages(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every customer's profile with the address of their photo and all their address and feedback rows as stored."""
    db = tables_of(db, root)
    profile = ["customer_id", "customer_created_at", "customer_name", "customer_email", "customer_ph_no", "customer_balance_amt"]
    accounts = db.customer_accounts.select(*profile, image_uri("customer_photo", CUSTOMER_FALLBACK_IMAGE).alias("photo"))
    for table, name in (("customer_addresses", "addresses"), ("feedbacks", "feedbacks")):
        children = rows_per_customer(db[table], [c for c in db[table].columns if c != "customer_id"], name)
        empty = F.array().cast(children.schema[name].dataType)
        accounts = accounts.join(children, "customer_id", "left").withColumn(name, F.coalesce(name, empty))
    return accounts


CUSTOMER_ACCOUNT_PAGES_SQL = """
SELECT c.customer_id, customer_created_at, customer_name, customer_email, customer_ph_no, customer_balance_amt,
       CASE WHEN customer_photo IS NULL THEN '/img/defaultPhoto.jpg'
            ELSE 'data:image/jpeg;base64,' || base64(customer_photo) END AS photo,
       COALESCE(a.rows, []) AS addresses, COALESCE(f.rows, []) AS feedbacks
FROM customer_accounts c
LEFT JOIN (SELECT customer_id, list({'customer_address_id': customer_address_id, 'address_type': address_type,
             'street': street, 'city': city, 'state': state, 'zip_code': zip_code} ORDER BY customer_address_id) AS rows
           FROM customer_addresses GROUP BY customer_id) a ON a.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, list({'feedback_id': feedback_id, 'rating': rating, 'feedback_text': feedback_text,
             'feedback_date': feedback_date} ORDER BY feedback_id) AS rows
           FROM feedbacks GROUP BY customer_id) f ON f.customer_id = c.customer_id
"""


def customer_profiles_for(db: Tables, ids: DataFrame) -> DataFrame:
    """Profile rows with address and feedback ids for the customers in ``ids``."""
    addresses = ids_per_customer(db.customer_addresses, "customer_address_id", "address_ids")
    feedback = ids_per_customer(db.feedbacks, "feedback_id", "feedback_ids")
    return (
        db.customer_accounts.select(
            "customer_id", "customer_name", "customer_email", "customer_ph_no", "customer_balance_amt"
        )
        .join(ids.select("customer_id").distinct(), "customer_id", "left_semi")
        .join(addresses, "customer_id", "left")
        .join(feedback, "customer_id", "left")
        .withColumn("address_ids", _empty_if_null("address_ids"))
        .withColumn("feedback_ids", _empty_if_null("feedback_ids"))
    )


def resolve_contacts(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """The customer behind each one-time-code contact: e-mail ignoring case, else exact phone."""
    db = tables_of(db, root)
    contacts = (
        db.activity_log.where(F.col("contact").isNotNull())
        .select("contact")
        .distinct()
        .withColumn("kind", F.when(F.col("contact").contains("@"), "email").otherwise("phone"))
        .withColumn(
            "match_key",
            F.when(F.col("kind") == "email", F.lower("contact")).otherwise(F.col("contact")),
        )
    )
    accounts = db.customer_accounts
    keys = accounts.select(
        F.lit("email").alias("kind"), F.lower("customer_email").alias("match_key"), "customer_id"
    ).unionByName(
        accounts.select(
            F.lit("phone").alias("kind"), F.col("customer_ph_no").alias("match_key"), "customer_id"
        )
    ).where(F.col("match_key").isNotNull())
    keys = keys.groupBy("kind", "match_key").agg(F.min("customer_id").alias("customer_id"))
    return contacts.join(keys, ["kind", "match_key"], "left").select("contact", "kind", "customer_id")


RESOLVE_CONTACTS_SQL = """
WITH contacts AS (SELECT DISTINCT contact FROM activity_log WHERE contact IS NOT NULL)
SELECT c.contact, CASE WHEN contains(c.contact, '@') THEN 'email' ELSE 'phone' END AS kind,
       CASE WHEN contains(c.contact, '@')
            THEN (SELECT MIN(customer_id) FROM customer_accounts a WHERE lower(a.customer_email) = lower(c.contact))
            ELSE (SELECT MIN(customer_id) FROM customer_accounts a WHERE a.customer_ph_no = c.contact) END AS customer_id
FROM contacts c
"""


def signup_series(
    db: "Tables | SparkSession",
    root: str | None = None,
    *,
    as_of: "dt.date | str" = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """New accounts per UTC day over the ``days`` days ending on ``as_of``, zero-filled."""
    db = tables_of(db, root)
    as_of = _as_date(as_of)
    first = as_of - dt.timedelta(days=days - 1)
    spark = db.customer_accounts.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("day")
    )
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    counts = (
        db.customer_accounts.where(
            (F.col("customer_created_at") >= F.lit(start)) & (F.col("customer_created_at") < F.lit(end))
        )
        .groupBy(F.to_date("customer_created_at").alias("day"))
        .agg(F.count("*").alias("signups"))
    )
    return spine.join(counts, "day", "left").select(
        "day",
        F.date_format("day", "MM-dd").alias("label"),
        F.coalesce("signups", F.lit(0).cast("bigint")).alias("signups"),
    )


SIGNUP_SERIES_SQL = """
SELECT d.day::DATE AS day, strftime(d.day, '%m-%d') AS label,
       (SELECT COUNT(*) FROM customer_accounts c WHERE c.customer_created_at::DATE = d.day::DATE) AS signups
FROM generate_series(DATE '2025-12-02', DATE '2025-12-31', INTERVAL 1 DAY) d(day)
"""


def new_customers(
    db: "Tables | SparkSession", root: str | None = None, *, as_of: "dt.date | str" = DEFAULT_AS_OF
) -> DataFrame:
    """Accounts created in the calendar month of ``as_of``."""
    db = tables_of(db, root)
    as_of = _as_date(as_of)
    month = as_of.replace(day=1)
    following = (month + dt.timedelta(days=32)).replace(day=1)
    created = F.col("customer_created_at")
    return db.customer_accounts.where(
        (created >= F.lit(dt.datetime.combine(month, dt.time())))
        & (created < F.lit(dt.datetime.combine(following, dt.time())))
    ).agg(F.lit(month).alias("month"), F.count("*").alias("new_customers"))


NEW_CUSTOMERS_SQL = """
SELECT DATE '2025-12-01' AS month, COUNT(*) AS new_customers
FROM customer_accounts
WHERE year(customer_created_at) = 2025 AND month(customer_created_at) = 12
"""


def testimonials(
    db: "Tables | SparkSession", root: str | None = None, *, min_rating: int = 3, k: int = 4
) -> DataFrame:
    """The ``k`` best-rated reviews of existing customers, ties by feedback id."""
    from pyspark.sql import Window

    db = tables_of(db, root)
    order = [F.desc("rating"), F.asc("feedback_id")]
    best = (
        db.feedbacks.where(F.col("rating") >= min_rating)
        .select("feedback_id", "customer_id", "rating", "feedback_text")
        .join(
            db.customer_accounts.select(
                "customer_id", "customer_name", F.col("customer_photo").isNotNull().alias("has_photo")
            ),
            "customer_id",
            "inner",
        )
        .orderBy(*order)
        .limit(k)
    )
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feedback_id",
        "rating",
        "feedback_text",
        "customer_name",
        "has_photo",
    )


TESTIMONIALS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f.rating DESC, f.feedback_id) AS INTEGER) AS rank,
       f.feedback_id, f.rating, f.feedback_text, c.customer_name, c.customer_photo IS NOT NULL AS has_photo
FROM feedbacks f JOIN customer_accounts c USING (customer_id)
WHERE f.rating >= 3
ORDER BY f.rating DESC, f.feedback_id
LIMIT 4
"""


def payment_register(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every payment of an existing customer with the customer's name."""
    db = tables_of(db, root)
    return db.payments.join(
        db.customer_accounts.select("customer_id", "customer_name"), "customer_id", "inner"
    ).select("payment_id", "payment_time", "payment_amt", "payment_method", "customer_id", "customer_name")


PAYMENT_REGISTER_SQL = """
SELECT p.payment_id, p.payment_time, p.payment_amt, p.payment_method, p.customer_id, c.customer_name
FROM payments p JOIN customer_accounts c USING (customer_id)
"""

# The nine headline counts of the home page and the table each one counts.
HEADLINE_COUNTS = [
    ("admins", "admins"),
    ("customers", "customer_accounts"),
    ("feedbacks", "feedbacks"),
    ("medicines", "medicines"),
    ("suppliers", "distributors"),
    ("stocks", "stocks"),
    ("purchases", "purchase_sessions"),
    ("payments", "payments"),
    ("invoices", "invoices"),
]


def table_counts(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """The nine home-page counts as (metric, value) rows; purchases count sessions."""
    db = tables_of(db, root)
    parts = [db[table].agg(F.lit(metric).alias("metric"), F.count("*").alias("value")) for metric, table in HEADLINE_COUNTS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, COUNT(*)::BIGINT AS value FROM {table}" for metric, table in HEADLINE_COUNTS
)
