"""Event analytics for click, sign-in, order and payment logs on Spark."""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Spark's Python workers take the library's code along, so only the driver has to have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
