"""Operators that turn a raw text corpus into training data for language models.

Document operators read the ``doc_id`` and ``text`` columns. Operators that annotate rows pass all
other columns through, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
