"""Operators that prepare a text corpus for language model training.

They take a DataFrame with ``doc_id`` and ``text`` columns, plus ``lang`` and ``source`` where documented. The jobs in
``holdfast.llm.jobs`` apply them to the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
