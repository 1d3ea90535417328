"""How reports move large rows between tasks."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from dispensary.operators import billing, orders
from dispensary.sources.tables import SCHEMAS, from_frames


@pytest.fixture
def shuffled_joins(spark):
    """No table is small enough to be broadcast and no shuffled parts are put together, as with large tables."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def moves_of_items(report, capsys) -> int:
    """How many shuffles carry medicine names or the item arrays made from them."""
    report.explain(mode="formatted")
    inputs = re.findall(r"^\(\d+\) Exchange.*\nInput \[\d+\]: \[(.*)\]$", capsys.readouterr().out, re.MULTILINE)
    assert inputs
    return sum(bool(re.search(r"medicine_name#|items#|buf#", columns)) for columns in inputs)


@pytest.mark.parametrize("report", [billing.invoice_lines, billing.invoice_register, billing.pending_invoices, billing.pending_quote, billing.invoice_documents])
def test_items_move_once_per_join_of_their_own(spark, shuffled_joins, capsys, report):
    db = from_frames(spark, {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})
    # The medicines themselves, the suppliers' names, and the way to the invoice.
    assert moves_of_items(report(db), capsys) <= 3


def test_options_of_a_best_seller_come_from_several_tasks(spark, shuffled_joins, monkeypatch):
    monkeypatch.setattr(orders, "ROWS_PER_PART", 100)
    rows = {
        "purchases": [(n, None, n, 1 + (n % 50 == 0), n % 7, 1, None) for n in range(300)],
        "medicines": [(n, "m", "c", None, "Tablet", None, None) for n in (1, 2)],
        "stocks": [(1, supplier, 5) for supplier in range(6)] + [(2, 0, 1)],
        "distributors": [(0, "s", None, None, [])],
    }
    db = from_frames(spark, {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})
    found = orders.supplier_options(db).withColumn("task", F.spark_partition_id()).collect()
    want = {(n, s, s == n % 7) for n in range(300) for s in (range(6) if n % 50 else [0])}
    assert len(found) == len(want) and {(r.purchase_id, r.supplier_id, r.selected) for r in found} == want
    assert len({r.task for r in found if r.purchase_id % 50}) > 1


@pytest.fixture
def invoiced(spark):
    """Forty customers with one invoice each, and one more with thirty, every seventh of them without a discount."""
    owners = [*range(40), *[40] * 30]
    time = dt.datetime(2025, 1, 1)
    rows = {
        "purchases": [(n, time + dt.timedelta(hours=n), owner, 1, None, 1, Decimal(n)) for n, owner in enumerate(owners)],
        "purchase_sessions": [(n, owner, time + dt.timedelta(hours=n)) for n, owner in enumerate(owners)],
        "invoices": [(n, time, n, None, Decimal(1) if n % 7 else None, None) for n in range(len(owners))],
        "customer_accounts": [(n, None, "n", f"{n}@example.com", str(n), None, Decimal(5)) for n in range(41)],
    }
    return from_frames(spark, {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def test_only_long_histories_are_cut_into_blocks(spark, invoiced, monkeypatch):
    whole = billing.balance_ledger(invoiced).collect()
    cut, scan = [], billing._scan
    monkeypatch.setattr(billing, "_scan", lambda facts, order, blocks: cut.append(blocks) or scan(facts, order, blocks))
    for rows_per_block, blocks in ((30, [1]), (8, [1, 4])):
        monkeypatch.setattr(billing, "ROWS_PER_BLOCK", rows_per_block)
        cut.clear()
        assert sorted(billing.balance_ledger(invoiced).collect()) == sorted(whole) and cut == blocks


def shares(report, capsys) -> set[int]:
    """Over how many tasks the rows of a report are dealt on purpose."""
    report.explain(mode="formatted")
    return {int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)}
