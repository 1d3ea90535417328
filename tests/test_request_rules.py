"""Rules of single requests, on small tables made up for each test."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from dispensary.plans import runs
from dispensary.sources.requests import decode_posts
from dispensary.sources.tables import Tables, tables_of

START = dt.datetime(2025, 1, 1)


@pytest.fixture()
def with_log(spark, data_dir):
    """The smallest tables, with a request log of the given (path, JSON fields) in order and other tables replaced."""

    def build(requests, first=1, **tables) -> Tables:
        db = tables_of(spark, os.path.join(data_dir, "sf0.001"))
        schema = db.activity_log.schema
        rows = []
        for n, (path, fields) in enumerate(requests):
            row = dict.fromkeys(schema.names)
            row |= {"log_id": first + n, "ts": START, "client_ip": "10.0.0.1", "http_method": "POST", "path": path}
            row |= {"content_type": "application/json", "body": json.dumps(fields), "status": 200}
            rows.append(tuple(row[name] for name in schema.names))
        changed = {"activity_log": spark.createDataFrame(rows, schema)}
        for name, values in tables.items():
            columns = db[name].schema
            changed[name] = spark.createDataFrame([tuple(v.get(c) for c in columns.names) for v in values], columns)
        return db.replace(**changed)

    return build


def outcomes(change):
    return [row.outcome for row in change.result.orderBy("seq").collect()]


def test_json_body_must_be_one_object(spark):
    bodies = {
        '{"a": 1}': "ok",
        ' {"a": "x"} ': "ok",
        '{"a": 1}&note=xxx': "malformed",
        '{"a": 1}, {"b": 2}': "malformed",
        '{"a": 1}, "b": 2': "malformed",
        "[1]": "malformed",
        '{"a": 1': "malformed",
    }
    log = spark.createDataFrame(
        [(n, "/x", START, "application/json", body) for n, body in enumerate(bodies)],
        "log_id long, path string, ts timestamp, content_type string, body string",
    )
    assert [row.status for row in decode_posts(log).orderBy("seq").collect()] == list(bodies.values())


def test_json_values_keep_their_text(spark):
    # A body made up for the test, with all kinds of numbers and with numbers inside strings.
    body = r'{"a": 12.50, "b": 1e2, "c": [1.0, "2.0", null], "d": "x \" 3.10, -4", "e": -0.00, "f": 12345678901234567890123, "g": {"h": 1}, "i": true, "k 5.0": null}'
    want = [("a", "12.50"), ("b", "1e2"), ("c", "1.0"), ("c", "2.0"), ("c", None), ("d", 'x " 3.10, -4'), ("e", "-0.00"), ("f", "12345678901234567890123"), ("g", '{"h":1}'), ("i", "true"), ("k 5.0", None)]
    long = json.dumps({"note": "9.50 " * 50_000, "n": 1})
    schema = "log_id long, path string, ts timestamp, content_type string, body string"
    log = spark.createDataFrame([(1, "/x", START, "application/json", body), (2, "/x", START, "application/json", long)], schema)
    rows = decode_posts(log).orderBy("seq").collect()
    assert [tuple(f) for f in rows[0].fields] == want
    assert [tuple(f) for f in rows[1].fields] == [("n", "1"), ("note", "9.50 " * 50_000)]


def test_chained_steps_count_no_invoice_twice(with_log, tmp_path):
    # One session of 50.00 is issued and settled in part, another of 20.00 is paid online; the customer owed 100.00 before.
    times = [START, START + dt.timedelta(days=1), START + dt.timedelta(days=2)]
    line = {"customer_id": 1, "medicine_id": 1, "supplier_id": None, "purchased_quantity": 1}
    account = {"customer_id": 1, "customer_name": "A", "customer_email": "a@x", "customer_ph_no": "1", "customer_balance_amt": Decimal("100.00")}
    db = with_log(
        [
            ("/admin/invoices/issue", {"purchase_session_id": 1, "admin_username": "a", "discount": "5.00"}),
            ("/customer/invoices/pay", {"customer_id": 1, "invoice_no": 2, "amount": "30.00", "method": "cash"}),
            ("/customer/pay", {"customer_id": 1, "purchase_session_id": 2, "amount": "15.00", "method": "upi"}),
        ],
        admins=[{"admin_username": "a"}],
        customer_accounts=[account],
        purchases=[line | {"purchase_id": n, "purchase_time": times[n - 1], "total_amt": amount} for n, amount in ((1, Decimal(50)), (2, Decimal(20)), (3, Decimal(7)))],
        purchase_sessions=[{"purchase_session_id": n, "customer_id": 1, "purchase_time": times[n - 1]} for n in (1, 2, 3)],
        invoices=[{"invoice_no": 1, "invoice_time": START, "purchase_session_id": 3, "admin_username": "a", "discount": Decimal(0)}],
        payments=[],
    )
    outcomes, after = runs.run_steps(db, runs.ORDER_TO_INVOICE, str(tmp_path))
    assert [r.outcome for r in outcomes.orderBy("seq").collect()] == ["ok"] * 3
    assert [r.customer_balance_amt for r in after.customer_accounts.collect()] == [Decimal("127.00")]  # 100 + 7 + 50 - 5 - 30 + 20 - 15
