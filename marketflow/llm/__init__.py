"""Operators that prepare a text corpus for training a language model.

Nothing else in marketflow imports this subpackage. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that marketflow does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
