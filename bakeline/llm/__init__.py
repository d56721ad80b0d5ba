"""Operators for preparing language-model training data: mixing, chat
formatting, de-duplication, toxicity and quality scoring, vector search and
sequence packing. Nothing outside this subpackage imports it.

Its Python functions travel to Spark's workers by value, so that executors
need numpy and pyarrow but not this library.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
