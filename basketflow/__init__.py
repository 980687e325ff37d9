"""Order analytics on Spark: ingest, validation, reports, fulfilment streams and forecasting.

Functions that run inside Python tasks (pandas batch and state functions) are sent to the
workers by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
