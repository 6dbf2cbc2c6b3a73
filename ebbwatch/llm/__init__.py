"""Operators that prepare a text corpus for training a language model.

A documents table has `doc_id` (bigint) and `text` (string) columns. Other columns are either
ignored or passed through. An output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. For this to work,
# code that runs in tasks must import individual names rather than their modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
