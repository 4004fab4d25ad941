"""Ingest, validate, search and analyse a national company register with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
