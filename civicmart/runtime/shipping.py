"""Serialization of the Python helpers that run on executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need this package installed.

    The functions may use the standard library, NumPy, pandas and Arrow, but no other project code.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
