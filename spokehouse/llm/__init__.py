"""Prepare a text corpus for language model training: filter, deduplicate, mix, tokenize, pack.

The operators take DataFrames; `queries` applies each to a directory of tables. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and Arrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
