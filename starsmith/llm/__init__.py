"""Operators that turn a web crawl into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column, and may have others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
