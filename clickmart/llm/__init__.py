"""Operators for preparing text and vectors as model training data."""

import sys

from pyspark import cloudpickle

# Python workers then run these modules' functions without this package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
