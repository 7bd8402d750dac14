"""quanta: Spark-native data-science jobs.

Operators are plain functions from DataFrame to DataFrame (or Column to
Column); fitted steps are ``pyspark.ml`` stages.  The ``plans`` package holds
the end-to-end jobs, one module per business domain, each taking
``(spark, data_dir)`` and returning a lazy DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (mapInPandas, applyInPandas, RDD
# lambdas) are serialised with their code, so executors need no installed
# copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
