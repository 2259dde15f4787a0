"""Prepare text for language model training: filtering, deduplication, tokenization and sharding.

Operators are functions on DataFrames. Documents have `doc_id` and `text` columns. A column added by
an operator replaces any input column of the same name. `queries` applies the operators to an
archive's tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
