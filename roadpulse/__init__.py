"""Freeway traffic analytics on Spark: from daily archives to congestion forecasts.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` the
readers and writers, ``models`` the classifier, ``streaming`` the live-feed consumers, and ``plans``
the runnable jobs that combine them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
