"""Grade research papers from 1 (off topic) to 5 (core) with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
