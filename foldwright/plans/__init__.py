"""End-to-end jobs, organised into one package per domain.

A job takes a SparkSession and an input directory and returns its main result. Jobs that also write reports, models
or submissions take an optional output directory. Where a job's result can be expressed in plain SQL, a DuckDB query
of the same name is stored alongside it, and the tests compare the two.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """Every job, under a name such as ``commerce.monthly_revenue``."""
    packages = {
        module_info.name: importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    }
    return {
        f"{name}.{job}": getattr(package, job)
        for name, package in packages.items()
        for job in package.__all__
    }
