"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Other columns are ignored or passed
through, regardless of their names. Unless an operator specifies otherwise, words are delimited by
space, tab, line feed, vertical tab, form feed and carriage return, and a null text has no words.
Texts are never truncated: tasks process them in small batches, and a very long text gets its own batch.
Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
