"""Close the correction desk's books: its whole log decided in order on one state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import stable
from dispensary.functions.storage import run_folder
from dispensary.operators import bookkeeping, line_edits
from dispensary.operators.changes import Change, write_change
from dispensary.operators.orders import SESSION_KEY
from dispensary.sources.requests import as_long, decode_bodies, field
from dispensary.sources.tables import Tables, tables_of


def credit_editors(db: Tables, requests: DataFrame, decided: DataFrame, invoices: DataFrame) -> DataFrame:
    """The invoices, each credited to the last admin who edited one of its lines after it was issued.

    A line whose session has several invoices by then counts for the first of them. Whether the edit was accepted does not matter.
    """
    edits = requests.where(F.col("path") == line_edits.ADMIN_PATH).select(
        "seq", as_long(field("purchase_id")).alias("purchase_id"), field("admin_username").alias("admin_username")
    )
    since = decided.where("outcome = 'ok'").where(F.col("path").isin(bookkeeping.ISSUE, bookkeeping.PAY))
    issued = invoices.select("invoice_no", "purchase_session_id").join(since.select("invoice_no", F.col("seq").alias("_since")), "invoice_no", "left")
    keyed = issued.join(db.purchase_sessions.select("purchase_session_id", *SESSION_KEY), "purchase_session_id")
    last = (
        edits.join(db.admins.distinct(), "admin_username", "left_semi")
        .join(db.purchases.select("purchase_id", *SESSION_KEY), "purchase_id")
        .join(keyed, SESSION_KEY)
        .where("_since is null or _since < seq")
        .groupBy("seq", "admin_username")
        .agg(F.min("invoice_no").alias("invoice_no"))
        .groupBy("invoice_no")
        .agg(F.max_by("admin_username", "seq").alias("_editor"))
    )
    return invoices.join(last, "invoice_no", "left").withColumn("admin_username", F.coalesce("_editor", "admin_username")).drop("_editor")


def close_desk_log_change(db: Tables) -> Change:
    decoded = stable(decode_bodies(db.desk_log))
    requests = decoded.where("status = 'ok'").drop("status")
    asked, replayed = line_edits.replay_edits(requests, db)
    edited = replayed.where("kind = 'edit' and outcome = 'ok'").join(db.purchases.select("purchase_id", *SESSION_KEY), "purchase_id")
    deltas = stable(edited.select("seq", *SESSION_KEY, (F.col("amount") - F.col("old_amount")).cast("decimal(21,2)").alias("delta")))
    books = bookkeeping.open_books(db)
    decided = bookkeeping.decide(requests, books, db.admins, deltas)

    lines = line_edits.outcomes(asked, replayed).select("seq", "outcome", F.col("amount").cast("decimal(21,2)").alias("total_amt"))
    accounts = decided.select("seq", "outcome", "balance")
    outcomes = lines.unionByName(accounts, allowMissingColumns=True)
    refused = F.when(F.col("status") == "ok", "unknown_path").otherwise("malformed")
    result = decoded.select("seq", "path", "status").join(outcomes, "seq", "left").select(
        "seq", "path", F.coalesce("outcome", refused).alias("outcome"), "total_amt", "balance"
    )
    tables = line_edits.tables_after(db, replayed) | bookkeeping.tables_after(db, books, decided)
    tables["invoices"] = credit_editors(db, requests, decided, tables["invoices"])
    return Change(result, tables)


def close_desk_log(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """Decide every request of the correction desk in order and write the tables and the rejected requests.

    Returns one row per request: its outcome, the line's new amount after an accepted line edit, and the customer's
    balance after any other accepted request.
    """
    db = tables_of(db, root)
    out = run_folder(db.spark, "close_desk_log")
    outcomes = write_change(close_desk_log_change(db), out)
    outcomes.where("outcome <> 'ok'").write.parquet(f"{out}/rejected.parquet")
    return outcomes
