"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its functions are pickled by value, so executors
need only NumPy, PyArrow, pandas and, for tokenization, ``tokenizers`` and ``pyahocorasick``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
