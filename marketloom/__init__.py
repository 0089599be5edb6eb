"""Customer, sales and forecasting analytics on PySpark.

``sources`` reads and publishes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``plans`` composes them into jobs, and ``streaming`` updates results
incrementally as files arrive.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
