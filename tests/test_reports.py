import os

import pytest

from dispensary.operators import billing, customers, orders
from tests.oracle import assert_same

CASES = [
    (customers.customer_spend, customers.CUSTOMER_SPEND_SQL),
    (customers.total_income, customers.TOTAL_INCOME_SQL),
    (customers.customer_directory, customers.CUSTOMER_DIRECTORY_SQL),
    (customers.resolve_contacts, customers.RESOLVE_CONTACTS_SQL),
    (customers.signup_series, customers.SIGNUP_SERIES_SQL),
    (customers.new_customers, customers.NEW_CUSTOMERS_SQL),
    (customers.testimonials, customers.TESTIMONIALS_SQL),
    (customers.payment_register, customers.PAYMENT_REGISTER_SQL),
    (customers.table_counts, customers.TABLE_COUNTS_SQL),
    (orders.cart_lines, orders.CART_LINES_SQL),
    (orders.cart_counts, orders.CART_COUNTS_SQL),
    (orders.supplier_options, orders.SUPPLIER_OPTIONS_SQL),
    (orders.session_totals, orders.SESSION_TOTALS_SQL),
    (orders.invoice_status, orders.INVOICE_STATUS_SQL),
    (billing.balance_ledger, billing.BALANCE_LEDGER_SQL),
    (billing.customer_balances, billing.CUSTOMER_BALANCES_SQL),
    (billing.admin_income, billing.ADMIN_INCOME_SQL),
    (billing.invoice_lines, billing.INVOICE_LINES_SQL),
    (billing.invoice_notices, billing.INVOICE_NOTICES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), root, sql)


from dispensary.operators import checks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_references_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(checks.check_references(spark, root), root, checks.CHECK_REFERENCES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_unique_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(checks.check_unique(spark, root), root, checks.CHECK_UNIQUE_SQL)


@pytest.mark.parametrize("blocks", [1, 3, 16])
def test_ledger_is_independent_of_block_count(spark, data_dir, blocks):
    root = os.path.join(data_dir, "odd")
    db = billing.tables_of(spark, root)
    cols = ["invoice_no", "customer_id", "prev_balance", "total_amt_to_pay", "net_total", "curr_balance"]
    got = billing.run_balances(billing.invoice_facts(db), blocks=blocks).select(*cols)
    assert_same(got, root, billing.BALANCE_LEDGER_SQL)


NESTED_CASES = [
    (billing.pending_quote, billing.PENDING_QUOTE_SQL),
    (orders.session_history, orders.SESSION_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", NESTED_CASES, ids=[c[0].__name__ for c in NESTED_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_reports_match_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), root, sql)
