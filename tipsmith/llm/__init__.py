"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` (long) and ``text`` columns. Null text is treated as an
empty string. Each operator documents how it handles null IDs and duplicate rows. Intermediate
tables are written to the session's shared directory, so losing an executor only requires retrying
its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
