"""Job discovery. A job is any public function of the library that maps `(spark, data_dir)` to a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "warehouse",
    "legacy",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


@cache
def jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    registry = {}
    for package in (
        importlib.import_module(f"tallyhouse.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    registry[name] = function
    return registry


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Job) -> dict[str, object]:
    """Return the job's optional parameters with their defaults."""
    parameters = inspect.signature(job).parameters
    return {
        name: param.default
        for name, param in parameters.items()
        if param.default is not param.empty
    }
