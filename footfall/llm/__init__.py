"""Corpus preparation for language-model training: scoring, cleaning, deduplication, mixing and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
