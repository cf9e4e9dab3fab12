"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from closebook import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public ``(spark, data_dir)`` functions in the batch and streaming packages."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def discover_default_arg_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the jobs that require no arguments besides ``spark`` and ``data_dir``."""
    return {
        name: job
        for name, job in discover_jobs().items()
        if len(inspect.getfullargspec(job).kwonlyargs) == len(job.__kwdefaults__ or {})
    }
