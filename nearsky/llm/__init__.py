"""Preparation of text corpora for training language models: filtering, deduplication, scoring and packing.

Nothing else in the library imports this subpackage. Its task code is pickled by value, so
executors need its third-party dependencies but do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
