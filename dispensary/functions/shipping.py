"""Make Python functions that run on executors independent of the executors' path.

Functions used by ``mapInPandas`` or ``applyInPandasWithState`` are pickled by
value together with their module, so executors need pandas and PySpark but
not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
