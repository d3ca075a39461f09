"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
