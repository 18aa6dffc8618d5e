"""Ship the library's pandas functions to Python workers by value.

Workers then need no installed copy of the package: the functions that run
inside tasks travel with the job, as closures do.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
