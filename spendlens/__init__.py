"""Media spend, delivery and paid-search reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the workbook helpers with the tasks that call them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
