"""Operators that turn a raw text corpus into training data for language models.

Each takes DataFrames, reads only the columns it names, and stores intermediate tables in the
session's shared folder, so losing an executor reruns only that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
