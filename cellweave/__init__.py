"""Single-cell gene and transposable-element analytics on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value, so executors need numpy and pyarrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
