"""Pickling a module by value, so that its code is serialized with the tasks."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Let a module's functions run on executors where this package is not installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
