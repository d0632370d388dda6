"""Claimloom: Spark jobs that build a graph of attributed claims from raw forum posts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the numpy helpers used in tasks are serialised with them. Executors then need
# only PySpark, numpy, pandas and Arrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
