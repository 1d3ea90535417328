"""The operators that share learned models run on workers that cannot import this package."""

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.shuffle.partitions", "2").getOrCreate())
from dispensary.llm import decontamination, languages, toxicity

def importable(rows):
    import importlib.util
    for batch in rows:
        yield batch.assign(id=int(importlib.util.find_spec("dispensary") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first()[0] == 0
# Texts made up for the test.
docs = spark.createDataFrame([(i, f"{'vile' if i % 3 else 'kind'} words number {i} of ten plain words in a row here", "en") for i in range(60)], "doc_id long, text string, lang string")
labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 > 0, 1).otherwise(0).alias("toxic"))
assert toxicity.score_documents(docs, toxicity.learn(docs, labels)).count() == 60
assert toxicity.drop_toxic(docs, toxicity.learn(docs, labels)).count() <= 60
assert languages.identify(docs, languages.learn(docs)).where("lang_pred = 'en'").count() == 60
items = docs.limit(1).select(F.lit("a").alias("item_id"), "text")
assert decontamination.find_phrases(docs, items).where("size(spans) > 0").count() >= 1
print("ran")
"""


def test_models_reach_workers_without_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, root, str(tmp_path)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=400
    )
    assert done.stdout.strip().endswith("ran"), done.stderr[-3000:]
