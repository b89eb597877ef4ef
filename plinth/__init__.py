"""plinth: everyday data work on Spark DataFrames and streams.

Accounts analytics (shared IPs, multi-account detection), quarantining
readers for JSON/CSV/XML feeds, a company graph with connected components,
NULL-aware concatenation, and message-stream hashing, deduplication and
JSON/Avro transcoding.  Every operator is a function over DataFrames so that
Catalyst plans and distributes the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions to Python workers by value, so executors run
# the Arrow-batched helpers without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
