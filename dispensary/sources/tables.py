"""Typed scans of the twelve pharmacy tables.

Every table is read with its declared schema. The file's own schema is checked
first (names and types, footer only), so a file whose columns or types drift
fails the job instead of silently producing NULLs. Zone-less timestamps in the
files are UTC times; loading a table pins the session zone to UTC so that the
dates and texts derived from them are UTC too.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

_ADDRESS = T.StructType(
    [
        T.StructField("supplier_address_id", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "admins": _schema(("admin_username", T.StringType())),
    "customer_accounts": _schema(
        ("customer_id", T.LongType()),
        ("customer_created_at", T.TimestampType()),
        ("customer_name", T.StringType()),
        ("customer_email", T.StringType()),
        ("customer_ph_no", T.StringType()),
        ("customer_photo", T.BinaryType()),
        ("customer_balance_amt", MONEY),
    ),
    "customer_addresses": _schema(
        ("customer_address_id", T.LongType()),
        ("address_type", T.StringType()),
        ("customer_id", T.LongType()),
        ("street", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("zip_code", T.StringType()),
    ),
    "feedbacks": _schema(
        ("feedback_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("feedback_text", T.StringType()),
        ("feedback_date", T.TimestampType()),
    ),
    "medicines": _schema(
        ("medicine_id", T.LongType()),
        ("medicine_name", T.StringType()),
        ("medicine_composition", T.StringType()),
        ("medicine_price", MONEY),
        ("medicine_type", T.StringType()),
        ("medicine_expiry_date", T.DateType()),
        ("medicine_img", T.BinaryType()),
    ),
    "distributors": _schema(
        ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()),
        ("supplier_email", T.StringType()),
        ("supplier_ph_no", T.StringType()),
        ("addresses", T.ArrayType(_ADDRESS)),
    ),
    "stocks": _schema(
        ("medicine_id", T.LongType()),
        ("supplier_id", T.LongType()),
        ("stock_quantity", T.IntegerType()),
    ),
    "purchases": _schema(
        ("purchase_id", T.LongType()),
        ("purchase_time", T.TimestampType()),
        ("customer_id", T.LongType()),
        ("medicine_id", T.LongType()),
        ("supplier_id", T.LongType()),
        ("purchased_quantity", T.IntegerType()),
        ("total_amt", MONEY),
    ),
    "purchase_sessions": _schema(
        ("purchase_session_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("purchase_time", T.TimestampType()),
    ),
    "invoices": _schema(
        ("invoice_no", T.LongType()),
        ("invoice_time", T.TimestampType()),
        ("purchase_session_id", T.LongType()),
        ("admin_username", T.StringType()),
        ("discount", MONEY),
        ("payment_id", T.LongType()),
    ),
    "payments": _schema(
        ("payment_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("payment_amt", MONEY),
        ("payment_time", T.TimestampType()),
        ("payment_method", T.StringType()),
    ),
    "activity_log": _schema(
        ("log_id", T.LongType()),
        ("ts", T.TimestampType()),
        ("client_ip", T.StringType()),
        ("http_method", T.StringType()),
        ("path", T.StringType()),
        ("content_type", T.StringType()),
        ("body", T.StringType()),
        ("contact", T.StringType()),
        ("otp_code", T.StringType()),
        ("status", T.IntegerType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The correction desk keeps a request log of its own, with the same columns.
SCHEMAS["desk_log"] = SCHEMAS["activity_log"]


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declaration."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_type(
            stored.elementType, declared.elementType
        )
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        if [f.name for f in stored.fields] != [f.name for f in declared.fields]:
            return False
        return all(
            _same_type(a.dataType, b.dataType)
            for a, b in zip(stored.fields, declared.fields)
        )
    return stored == declared


def check_schema(name: str, stored: T.StructType) -> None:
    declared = SCHEMAS[name]
    if not _same_type(stored, declared):
        got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.fields)
        want = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in declared.fields)
        raise SchemaMismatch(f"{name}: stored ({got}) but declared ({want})")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00"}


def use_utc(spark: SparkSession) -> None:
    """Stored timestamps are UTC wall-clock times; dates and texts derived from them need a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_ZONES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# File sets whose footers already passed the schema check, per application. Reading footers
# is a Spark job per table; a table's files do not change once written (a rewrite makes new
# file names), so one check per file set is enough.
_VERIFIED: set[tuple[str, str, str, tuple[str, ...]]] = set()


def load_table(spark: SparkSession, root: str, name: str, *, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema, failing on schema drift."""
    use_utc(spark)
    path = table_path(root, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if verify:
        seen = (spark.sparkContext.applicationId, name, path, tuple(sorted(df.inputFiles())))
        if seen not in _VERIFIED:
            check_schema(name, spark.read.parquet(path).schema)
            _VERIFIED.add(seen)
    return df


class Tables(Mapping[str, DataFrame]):
    """Lazily opened pharmacy tables under one folder, plus any overrides.

    Operators take a ``Tables`` (or any mapping of name to DataFrame). Use
    :meth:`replace` to run an operator on changed tables without touching the
    stored ones.
    """

    def __init__(self, spark: SparkSession, root: str | None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        #: The balance ledger of exactly these tables, once a job has written it.
        self.written_ledger: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = load_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        return iter(TABLE_NAMES if self.root is not None else self._frames)

    def __len__(self) -> int:
        return len(TABLE_NAMES) if self.root is not None else len(self._frames)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def tables_of(db: "Tables | SparkSession", root: str | None = None) -> Tables:
    """Accept either a ``Tables`` or a ``(spark, root)`` pair."""
    if isinstance(db, Tables):
        return db
    if isinstance(db, SparkSession):
        if root is None:
            raise ValueError("a table folder is required with a SparkSession")
        return Tables.open(db, root)
    raise TypeError(f"expected Tables or SparkSession, got {type(db).__name__}")


def from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
    return Tables(spark, None, frames)


def names(tables: Iterable[str] | None = None) -> tuple[str, ...]:
    return tuple(tables) if tables is not None else TABLE_NAMES
