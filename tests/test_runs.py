import json
import os
import tempfile
from dispensary.plans import runs
from dispensary.sources.tables import load_table


def test_written_ledger_and_allocation_read_back(spark, sf):
    out = tempfile.mkdtemp(prefix="written-")
    runs.write_ledger_tables(spark, os.path.join(out, "ledger"), sf)
    invoices = spark.read.parquet(os.path.join(out, "ledger", "invoices.parquet"))
    assert invoices.count() == load_table(spark, sf, "invoices").count()
    assert {"prev_balance", "net_total", "curr_balance"} <= set(invoices.columns)
    runs.write_allocation(spark, os.path.join(out, "alloc"), sf)
    closing = spark.read.parquet(os.path.join(out, "alloc", "stocks.parquet"))
    assert closing.where("stock_quantity < 0").count() == 0
    assert closing.count() == load_table(spark, sf, "stocks").count()


def test_runs_return_what_they_write(spark, sf):
    ledger = {r.customer_id: r for r in sorted(runs.balance_ledger_run(spark, sf).collect(), key=lambda r: r.invoice_no)}
    for row in runs.customer_balances_run(spark, sf).where("invoices > 0").collect():
        assert row.balance == ledger[row.customer_id].curr_balance
    posts = load_table(spark, sf, "activity_log").where("http_method = 'POST'").select("log_id").distinct()
    assert runs.decode_requests_run(spark, sf).count() == posts.count()
    sessions = {r.purchase_session_id for r in load_table(spark, sf, "purchase_sessions").collect()}
    assert sessions <= {r.purchase_session_id for r in runs.session_totals_run(spark, sf).collect()}


def test_notices_are_appended_once(spark, odd, tmp_path):
    from dispensary.operators.billing import append_notices, invoice_notices

    notices, outbox = invoice_notices(spark, odd), str(tmp_path / "outbox.parquet")
    append_notices(notices.where("invoice_no % 2 = 0"), outbox)
    append_notices(notices, outbox)
    append_notices(notices, outbox)
    assert sorted(spark.read.parquet(outbox).collect()) == sorted(notices.collect())
