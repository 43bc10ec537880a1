"""Build one profile per user with Spark and deliver the profiles to a marketing service."""

import sys

from pyspark import cloudpickle

# Pickle the functions that run in Python workers by value, so executors do not need this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
