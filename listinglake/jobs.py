"""Job discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "ingest",
    "plans",
    "gold",
    "catalog",
    "curation",
    "analytics",
    "graph",
    "text",
    "ml",
    "streaming",
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"listinglake.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )
