"""Operators that prepare a text corpus for training language models.

This package is pickled by value and shipped with each task, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
