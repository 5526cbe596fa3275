"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and selects only the columns it needs, so extra columns never
collide with internal ones. Null text is treated as empty, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
