"""Operators for preparing language-model training data.

Functions that run inside Spark's Python tasks are shipped by value, so worker
machines need numpy, pyarrow and tiktoken but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
