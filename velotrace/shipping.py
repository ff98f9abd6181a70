"""Make functions that run in Python workers travel with the task.

Spark pickles a pandas function by reference to its module when that module is importable on
the driver.  Executors only have what the deployment installed, so modules whose functions run
inside tasks register themselves here to be pickled by value instead.  Their functions may
then use only the standard library, numpy, pandas and pyarrow inside the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
