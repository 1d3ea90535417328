import os

import duckdb
import pytest

from dispensary.operators import supply
from dispensary.sources.tables import tables_of


def test_spelling_and_order_of_ingredients_do_not_matter(spark):
    texts = ["Zinc  5 mg, Iron 2 mg", "iron 2 mg ,ZINC 5 mg,, Excipients q.s.,zinc 5 mg", "Zinc 50 mg, Iron 2 mg", "excipients q.s."]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [row[0] for row in frame.select(supply.ingredients(frame.text)).collect()]
    assert found[0] == found[1] == ["iron 2 mg", "zinc 5 mg"] and found[2] != found[0] and found[3] == []
