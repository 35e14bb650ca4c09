"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they return one row per
input row and preserve its other columns; a result column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only NumPy, pandas and PyArrow, not an installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
