"""Operators that turn web pages and raw documents into training data for a language model.

Each module implements one operator as DataFrame functions; ``queries`` applies them to the tables in a data
folder. Operators that add columns overwrite existing columns of the same name and preserve all others.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
