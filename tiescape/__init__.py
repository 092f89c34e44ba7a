"""Tiescape: build a labelled network map from raw pairs of names, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
