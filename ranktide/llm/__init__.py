"""Operators that turn a web crawl into training data for a language model.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need NumPy,
PyArrow and the hashing and tokenizer libraries, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
