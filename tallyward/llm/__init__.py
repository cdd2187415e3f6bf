"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

The operators take documents with ``doc_id`` and ``text`` and read no other column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
