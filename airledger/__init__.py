"""Ingest, audit and enrich weather, sensor and air pollution readings with Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
