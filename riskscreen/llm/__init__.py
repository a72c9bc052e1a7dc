"""Spark operators that turn a web crawl into training data for language models.

The NumPy and Arrow code is pickled by value into task closures, so executors need the
third-party libraries installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
