"""Roadlag: find the road segments where buses are delayed, with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors need NumPy and
# PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
