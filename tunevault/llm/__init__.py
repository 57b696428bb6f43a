"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# The operators' task functions travel by value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
