"""Every name, e-mail and phone a customer has had, and when."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import max_id, number_in_order, stable
from dispensary.functions.replay import Fold, replay
from dispensary.functions.storage import run_folder
from dispensary.operators.contacts import contact_keys, contending
from dispensary.sources.requests import as_long, as_money, blank_to_null, field, has, requests
from dispensary.sources.tables import Tables, tables_of

REGISTER, PROFILE, OVERRIDE, DELETE = "/register", "/customer/profile", "/admin/customers/edit", "/admin/customers/delete"
DETAILS = {"name": "customer_name", "email": "customer_email", "phone": "customer_ph_no"}
#: The longest name, e-mail and phone that a registration may bring.
LONGEST = {"name": 20, "email": 50, "phone": 15}


class Accounts(Fold):
    """The accounts of one set as each request leaves them. A version is written once the next one, or the account's end, is known."""

    def __init__(self):
        self.current, self.holders = {}, {}

    def contacts(self, version: dict) -> list[tuple]:
        return [("phone", version["phone"]), ("email", version["email_key"])]

    def start(self, account: str, version: dict) -> None:
        self.current[account] = version
        for contact in self.contacts(version):
            self.holders.setdefault(contact, set()).add(account)

    def end(self, account: str, at: int | None) -> dict:
        version = self.current.pop(account)
        for contact in self.contacts(version):
            self.holders[contact].discard(account)
        return version | {"account": account, "valid_to": at}

    def take(self, row: dict) -> list[dict]:
        account, old = row["account"], self.current.get(row["account"])
        new = {key: row[key] for key in ("name", "email", "email_key", "phone")}
        if row["seq"] is None or row["path"] == REGISTER:
            if row["seq"] is None or not self.taken(account, new):
                self.start(account, new | {"version": 1, "valid_from": row["at"]})
            return []
        if old is None:
            return []
        at = max(row["at"], old["valid_from"] or row["at"])
        if row["path"] == DELETE:
            return [self.end(account, at)]
        after = {key: old[key] if value is None else value for key, value in new.items()}
        if self.taken(account, new) or all(after[key] == old[key] for key in DETAILS):
            return []
        ended = self.end(account, at)
        self.start(account, after | {"version": old["version"] + 1, "valid_from": at})
        return [ended]

    def taken(self, account: str, new: dict) -> bool:
        return any(self.holders.get(contact, set()) - {account} for contact in self.contacts(new) if contact[1] is not None)

    def close(self) -> list[dict]:
        return [version | {"account": account} for account, version in self.current.items()]


def account_requests(db: Tables) -> DataFrame:
    """Requests that may change who holds an account, without those refused for their own fields."""
    given = {name: field(name) for name in DETAILS}
    complete = has("name") & has("email") & has("phone")
    short = F.lit(True)
    for name, longest in LONGEST.items():
        short = short & (F.char_length(given[name]) <= longest)
    path = F.col("path")
    sound = (
        F.when(path == REGISTER, complete & short)
        .when(path == OVERRIDE, complete & has("customer_id") & as_money(field("balance")).isNotNull())
        .otherwise(F.lit(True))
    )
    details = [F.when(path != DELETE, blank_to_null(value)).alias(name) for name, value in given.items()]
    rows = requests(db, [REGISTER, PROFILE, OVERRIDE, DELETE]).where(sound)
    return rows.select("seq", "path", F.unix_micros("ts").alias("at"), as_long(field("customer_id")).alias("named"), *details)


def customer_history(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Every version of each customer's name, e-mail and phone with the time it was valid, written to a fresh run folder.

    Registrations, profile edits, admin overrides and deletions count in log order on one state. ``valid_to`` is null for
    the current version. The id of a new customer depends on how many registrations were accepted before. All
    are taken as accepted first; where the replay shows otherwise, ids are dealt out anew and the log replayed, until they stay the same.
    """
    db = tables_of(db, root)
    rows = stable(account_requests(db))
    stored = db.customer_accounts.select(
        F.concat(F.lit("stored "), "customer_id").alias("account"),
        F.unix_micros("customer_created_at").alias("at"),
        *[F.col(column).alias(name) for name, column in DETAILS.items()],
    )
    keyed = lambda frame: frame.withColumn("keys", contact_keys("email", "phone")).withColumn("email_key", F.lower("email"))
    registers = F.col("path") == REGISTER
    first_id = max_id(db.customer_accounts, "customer_id")
    number = lambda adds: stable(number_in_order(adds.select("seq"), ["seq"], "new_id", first_id).select("seq", "new_id"))
    numbers, settled = number(rows.where(registers)), False
    while not settled:
        added = numbers.select(F.col("new_id").alias("named"), F.concat(F.lit("added "), "seq").alias("_added"))
        account = F.when(registers, F.concat(F.lit("added "), "seq")).otherwise(F.coalesce("_added", F.concat(F.lit("stored "), "named"), F.lit("none")))
        asked = keyed(rows.join(added, "named", "left").withColumn("account", account).drop("_added", "named"))
        versions = stable(
            replay(
                contending(asked, keyed(stored)), "set", ["seq"], Accounts,
                "account string, version int, valid_from long, valid_to long, name string, email string, phone string",
            )
        )
        fresh = versions.where("version = 1 and account like 'added %'").select(F.substring_index("account", " ", -1).cast("bigint").alias("seq"))
        accepted = number(fresh)
        settled = accepted.exceptAll(numbers).isEmpty() and numbers.exceptAll(accepted).isEmpty()
        numbers = accepted
    ids = numbers.select(F.concat(F.lit("added "), "seq").alias("account"), "new_id")
    untouched = stored.join(versions.select("account").distinct(), "account", "left_anti").withColumnRenamed("at", "valid_from")
    everyone = versions.unionByName(untouched.withColumn("version", F.lit(1)), allowMissingColumns=True).join(ids, "account", "left")
    history = everyone.select(
        F.coalesce("new_id", F.substring_index("account", " ", -1).cast("bigint")).alias("customer_id"),
        "version",
        *[F.timestamp_micros(name).alias(name) for name in ("valid_from", "valid_to")],
        *[F.col(name).alias(column) for name, column in DETAILS.items()],
    )
    path = os.path.join(run_folder(db.spark, "customer_history"), "customer_history.parquet")
    history.write.parquet(path)
    return db.spark.read.schema(history.schema).parquet(path)
