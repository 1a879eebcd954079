"""Job discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from slotcast import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` and `streaming` that take `spark` and `data_dir`, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default arguments, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


def _is_job(function: Job) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
