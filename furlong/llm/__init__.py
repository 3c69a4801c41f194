"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames and a thin
job ``(spark, base_dir) -> DataFrame`` that applies it to the stored tables.
Functions that run inside Spark tasks are pickled by value, so executors need
not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
