"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``; ``jobs``
runs each operator on a directory of Parquet tables. Nothing else in the library depends on this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on
# executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
