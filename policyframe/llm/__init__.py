"""Prepare a text corpus for language model training: filtering, deduplication, scrubbing and token output.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator processes the full text,
treats null text as empty, and passes a null ``doc_id`` through like any other value. Extra columns never conflict
with an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
