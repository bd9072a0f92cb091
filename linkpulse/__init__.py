"""linkpulse: link registration and click analytics on Apache Spark.

Batch operators are plain functions from DataFrames to a DataFrame; they
compose with ``DataFrame.transform``.  Structured Streaming jobs reuse the
same column expressions.  ``linkpulse.plans.jobs`` holds ready-to-run jobs
that read a folder of Parquet tables and return their result.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run in Spark's Python workers (pandas
# UDFs, mapInPandas scans, stateful stream functions) are shipped by value,
# so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
