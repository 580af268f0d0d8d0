"""Foldwright: Spark data pipelines for predictive modelling.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``learning`` fits and scores
models, ``sources`` reads and writes files, ``streaming`` holds the incremental operators, and ``plans``
combines them into complete jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
