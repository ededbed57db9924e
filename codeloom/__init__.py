"""Build and maintain the code property graph of Python source trees with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so executors
# need PySpark, Arrow and NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
