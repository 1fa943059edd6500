"""Named queries. Each takes ``(spark, data_dir)``, reads the tables it needs, and returns a DataFrame.

Queries are grouped into subpackages by topic. Each subpackage includes ``.sql`` files with equivalent plain
SQL, and the tests compare the results of the two. Queries that write data accept an ``output_dir`` and
default to scratch storage.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Every public function defined in a subpackage is a query."""
    subpackages = [
        import_module(f"{__name__}.{item.name}")
        for item in pkgutil.iter_modules(__path__)
        if item.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }
