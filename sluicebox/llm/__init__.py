"""Operators that prepare a text corpus for training language models.

They share these conventions:

- A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty.
- Rows that share a `doc_id` are treated as duplicates and get the same result.
- Other columns pass through unchanged, unless an operator returns a column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
