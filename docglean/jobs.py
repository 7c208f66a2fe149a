"""Job discovery: find the ``(spark, data_dir)`` functions in ``plans`` and ``streaming``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from docglean import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters.values())
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if function.__module__ == module_info.name and required == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs
