"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a full job write to a new directory under ``spark.checkpoint.dir`` and return the
written output. To choose the output path, call the job directly or use the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of this package's modules, keyed by query name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if not info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
