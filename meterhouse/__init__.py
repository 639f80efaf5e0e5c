"""A PySpark lakehouse for monthly taxi-trip files: ingest, clean, model, test and report."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so this package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
