"""Text corpus preparation for LLM training: filtering, deduplication, scrubbing, mixing and sharding.

Documents have ``doc_id`` and ``text`` columns. Unless documented otherwise, operators return one row per input row
with their output columns added. Input columns with the same names are overwritten, and all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
