"""Model settings, fitting, the model store and scoring with Spark ML tree ensembles.

Functions of this package that run inside Spark tasks travel with their code, so
executors need numpy but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
