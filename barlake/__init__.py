"""A PySpark lakehouse for market price bars.

Streams CSV files into a typed bronze table, a cleaned silver table and a versioned gold table of daily metrics. The
gold table supports screening, corrections, time travel and analytics.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
