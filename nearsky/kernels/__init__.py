"""NumPy kernels that run inside tasks, on batches whose size Spark has already bounded.

These modules are pickled by value with the tasks that use them, so executors do not need the package installed.
They must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
