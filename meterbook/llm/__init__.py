"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* An empty input returns an empty DataFrame with the usual output schema.
* ``doc_id`` may be null or duplicated. A "per row" result has one row for each input row.
* Other columns are never read. An input column named like an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
