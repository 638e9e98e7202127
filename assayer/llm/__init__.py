"""Text corpus preparation for language model training: filtering, deduplication, tokenization and storage.

Operators that evaluate or encode documents preserve all input rows and columns and append their result columns. An
input column with the same name as a result column is overwritten; no other names are reserved. ``assayer.llm.jobs``
applies each operator to the corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
