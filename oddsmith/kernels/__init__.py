"""NumPy kernels that Spark tasks apply to batches of rows.

These modules are pickled by value and shipped with each task, so executors do not need the package
installed. They must therefore not import anything from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
