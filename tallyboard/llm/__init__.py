"""Prepare text for language-model training: classify, deduplicate, clean, tokenise and shard.

Spark handles partitioning, joins and aggregation; NumPy processes Arrow batches inside the tasks.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
