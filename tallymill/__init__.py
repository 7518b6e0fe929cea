"""Word statistics, inverted indexes, export aggregation and clustering on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few numpy helpers that run on executors are serialized with each task.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
