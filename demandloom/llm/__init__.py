"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

The operators take and return DataFrames, and `jobs` applies each one to a directory of tables.
The forecasting library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
