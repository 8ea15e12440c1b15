"""Operators that turn crawled text into training data for language models.

Each operator takes DataFrames, reads only its documented columns, and returns one row per input
row unless stated otherwise. `queries` applies them to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
