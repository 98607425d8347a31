"""Text corpus preparation for language-model training: filtering, deduplication, scans, packing and sharding.

A documents table has an integer ``doc_id`` and a ``text`` column. Both may contain duplicates and nulls.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
