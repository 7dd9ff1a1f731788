"""plumage: Spark-native analytics over streams and tables of tweet messages.

The package turns raw broker messages (one JSON tweet per message) into typed
DataFrames, counts hashtags and links, ranks them, answers bulk lookup and
keyword-search requests, and keeps restart-safe count tables and a search
index up to date with Structured Streaming.  Every transformation is a plain
function from DataFrame to DataFrame, so the same code serves batch and
streaming input.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run in Spark's Python workers
# (pandas UDFs, mapInPandas, applyInPandas) are shipped by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
