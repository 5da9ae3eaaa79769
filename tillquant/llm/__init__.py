"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors need NumPy and Arrow, but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
