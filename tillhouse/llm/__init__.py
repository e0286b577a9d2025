"""Operators that turn a text corpus into training data for language models.

Operators take DataFrames with a `text` column and, where documents are compared or ordered, an
integer `doc_id`. Unless documented otherwise, an operator returns one row per input row, passes
other columns through, and overwrites existing columns that share a name with its output columns.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
