"""Prepare a text corpus for language-model training: filtering, deduplication, scans and encoding.

The operators take DataFrames with ``doc_id`` and ``text``. Words are delimited by ASCII whitespace,
and null text contains no words. Nothing else in segue imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
