"""Spark jobs for measuring how well a model retains one task after fine-tuning on another."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with their tasks.
# This avoids having to install the package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
