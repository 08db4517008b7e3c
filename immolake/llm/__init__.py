"""Operators that prepare a text corpus for training language models.

Operators that add columns preserve all input rows and columns. An added column overwrites any
input column of the same name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
