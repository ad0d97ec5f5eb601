"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside tasks; shipping them by value lets executors run
# them without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
