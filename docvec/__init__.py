"""Content-addressed document store, deferred embedding and vector search on Spark."""

import sys

from pyspark import cloudpickle

from docvec.settings import EXAMPLE, Settings

__all__ = ["EXAMPLE", "Settings"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
