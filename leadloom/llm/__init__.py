"""Corpus preprocessing for language model training. The rest of the library does not depend on it.

Operators take DataFrames with the columns listed in their docstrings, usually ``doc_id`` and
``text``, and ignore all other columns regardless of name. They never truncate text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
