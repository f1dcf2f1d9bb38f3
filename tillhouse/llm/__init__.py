"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

The operators read documents from the columns ``doc_id`` (an integer) and ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
