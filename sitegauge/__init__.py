"""Manufacturing KPI reporting by site and month, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so helpers that run in Python workers are serialized with their tasks and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
