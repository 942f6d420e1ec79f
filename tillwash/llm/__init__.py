"""Prepare a text corpus for training a language model: filter, deduplicate, pack and publish it.

Every operator takes DataFrames and the names of its input columns. Other columns, regardless of
their names, are ignored or passed through as described in the operator's docstring.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need only third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
