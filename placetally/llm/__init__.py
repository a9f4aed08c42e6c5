"""Operators that turn raw text into training data for language models.

Each operator takes and returns DataFrames. Those that add columns preserve all input rows, including duplicates, and
all input columns, except that a new column overwrites an existing one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
