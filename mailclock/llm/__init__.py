"""Prepare language model training data from crawled documents and web pages.

A *document* is a row with a long ``doc_id`` and a string ``text``. Both are nullable, and ids need
not be unique. Rows that match on both columns are duplicates of the same document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
