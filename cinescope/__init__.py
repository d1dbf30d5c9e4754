"""cinescope: film and television catalogue analytics on Apache Spark.

The library turns the raw catalogue dumps (titles, ratings, credits, people and
a rating change feed) into typed tables, rankings, yearly reports, co-actor
network measures and streaming rating tables. Every job is a lazy DataFrame
plan; Spark plans, partitions and shuffles the work.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions sent to executors (the few pandas UDFs) travel by value, so
# workers need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
