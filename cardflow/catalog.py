"""Discovery of jobs that run on a data folder, based on the signature ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardflow import models, plans, reports, streaming

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions with the job signature, keyed by name."""
    jobs = {}
    for package in (plans, streaming, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_job(function):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
