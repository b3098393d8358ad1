"""Small NumPy kernels that run on executors, for operations that Spark SQL cannot express well.

Each is vectorized over an Arrow batch. Kernels are pickled by value, so executors do not need this
package installed; for that reason they must not import anything else from it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
