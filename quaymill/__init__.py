"""Spark jobs for demand-surge forecasting, content operations, FAQ retrieval, bot analytics and training data."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
