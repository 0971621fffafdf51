"""Ship Python helpers to executors with their code.

Vectorised helpers run in Python workers on the executors. Registering their
module with cloudpickle by value sends the functions' code with each task, so
executors need only PySpark and the standard data libraries, not this package.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
