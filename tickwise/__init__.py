"""tickwise: market-quote analytics on Spark DataFrames and Structured Streaming.

The package decodes and validates JSON quote feeds, samples exchange prints
once per second, summarizes prices over tumbling arrival windows, keeps a
last-write-wins trade table, and maintains each viewer's bounded chart series,
both over stored tables and over live streams.

Layout:
    functions/  column expressions (JSON checks, price and time parsing, encoders)
    operators/  DataFrame -> DataFrame building blocks
    sources/    table and topic readers, folder sinks
    plans/      named batch jobs composed from operators
    streaming/  Structured Streaming jobs and their run helpers
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers receive this package's functions (pandas UDFs, keyed-state
# functions) by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
