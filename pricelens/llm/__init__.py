"""Preparing text corpora for language-model training: one module per operator.

Functions that run inside Spark tasks travel to the executors by value, so
those need numpy, pandas and the standard library, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
