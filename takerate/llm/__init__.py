"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, texts are never truncated, and empty input gives empty output.
A word is a run of characters other than space and U+0009 to U+000D.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
