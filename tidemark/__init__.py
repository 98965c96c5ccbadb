"""tidemark: business analytics on Spark.

Data cleaning and reshaping, customer and operations marts, statistical inference,
regression with inference, clustering, supervised learning and the preparation of
text and sequence data, written as DataFrame jobs that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (mapInPandas, applyInPandas)
# travel by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
