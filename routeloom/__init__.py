"""Airline route analytics on Spark: from raw ticket files to clusters of similar routes."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so executors need
# NumPy and Arrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
