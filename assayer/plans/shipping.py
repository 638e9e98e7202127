"""Ship Python helpers to executors that do not have the library installed."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_on_executors(definition: Callable) -> Callable:
    """Register the module of a function or class to be pickled by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[definition.__module__])
    return definition
