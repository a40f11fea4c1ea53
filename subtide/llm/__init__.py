"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

The operators take documents as a DataFrame with `doc_id` and `text`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
