"""Double billing against SQL, and the tables written without it; values that inserted rows get from the schema."""

import os

import pytest

from dispensary.operators import billing, corrections
from dispensary.sources.tables import Tables
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_double_billing(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    db = Tables.open(spark, root)
    change = corrections.correct_double_billing_change(db)
    assert_same(change.result, root, corrections.DOUBLE_BILLING_SQL)
    key = lambda r: tuple(r)[1:]
    after, before = (table.collect() for table in (change.tables["purchases"], db.purchases))
    assert len(before) > len(after) == len(set(map(key, before))) and set(map(key, after)) == set(map(key, before))
    balances = {r.customer_id: r.balance for r in change.tables["customer_accounts"].collect()}
    want = {r.customer_id: r.balance for r in billing.customer_balances(db).collect()}
    want |= {r.customer_id: r.correct_balance for r in change.result.collect() if r.customer_id in want}
    assert balances == want
