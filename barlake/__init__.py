"""Build, maintain and analyse an archive of one-minute price bars on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the helpers that run inside tasks by value, so executors need PyArrow and pandas but
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
