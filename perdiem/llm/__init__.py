"""Operators that turn a table of documents into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is always treated
as empty, and other columns are ignored or passed through unchanged, regardless of their names.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
