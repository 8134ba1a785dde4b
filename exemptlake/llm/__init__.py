"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory
of tables with production parameters.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
