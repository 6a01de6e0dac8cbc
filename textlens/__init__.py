"""Text analytics on Spark: TF-IDF, latent semantic analysis and review classification."""

import sys

from pyspark import cloudpickle

# Pickle the few Arrow functions that run inside tasks by value, so executors need NumPy,
# pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
