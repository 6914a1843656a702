"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id``, ``text``, ``lang`` and ``source``. Words are delimited by ASCII
whitespace, and null text is treated as empty. Each operator's docstring describes how it handles
nulls, duplicate rows and extra columns. The jobs in ``queries`` apply the operators to a data
directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
