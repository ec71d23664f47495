"""Fitted models and similarity searches. Spark partitions the work; NumPy runs the computation within each task."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
