"""Operators that prepare a text corpus for training language models.

Most take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, words are delimited by ASCII whitespace, a null text has no words, other columns pass
through, and an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
