"""Operators that prepare text for training language models.

Each module holds one operator and the query that applies it to a folder of
tables. The functions that run inside Spark tasks travel by value, so
executors need the libraries they use but not this package.
"""

from dispensary.functions.shipping import ship_by_value

ship_by_value(__name__)
