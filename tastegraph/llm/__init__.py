"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and encoding.

Each operator selects only the columns it needs, so extra input columns never cause name collisions.
Empty input produces empty output. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
