import os

import pytest

from dispensary.operators import customers, orders, receivables, sales
from tests.oracle import assert_same

CASES = [
    (sales.also_bought, sales.ALSO_BOUGHT_SQL),
    (sales.expired_sales_recall, sales.EXPIRED_SALES_SQL),
    (sales.expired_stock, sales.EXPIRED_STOCK_SQL),
    (sales.sales_report, sales.SALES_REPORT_SQL),
    (receivables.receivables_aging, receivables.RECEIVABLES_AGING_SQL),
    (orders.open_carts, orders.OPEN_CARTS_SQL),
    (customers.customer_account_pages, customers.CUSTOMER_ACCOUNT_PAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_about_as_close_as_the_flat_rate_or_closer(spark, data_dir, folder):
    rows = sales.restock_forecast(spark, os.path.join(data_dir, folder)).collect()
    assert rows and all(r.forecast >= 0 and r.shortfall == max(0, r.forecast - r.stock) for r in rows)
    assert sum(abs(r.backtest - r.sold) for r in rows) <= 1.1 * sum(abs(r.flat - r.sold) for r in rows)
