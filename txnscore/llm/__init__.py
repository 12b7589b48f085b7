"""Operators for preparing text corpora: cleaning, de-duplication, scoring and packing.

Functions of this package that run inside Spark tasks travel with their code, so
executors need numpy and pandas but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
