"""Discovery of this package's queries and jobs by signature and name, for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from clickwake import plans

Runnable = Callable[..., DataFrame]


def discover_queries() -> dict[str, Runnable]:
    """Return the functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        function.__name__: function
        for function in _iter_public_functions()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Runnable]:
    """Return the ``run_*`` functions, keyed by name without the prefix."""
    return {
        function.__name__.removeprefix("run_"): function
        for function in _iter_public_functions()
        if function.__name__.startswith("run_")
    }


def _iter_public_functions() -> Iterator[Runnable]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                yield function
