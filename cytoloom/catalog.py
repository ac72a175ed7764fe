"""Job discovery and lookup by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from cytoloom import plans, streaming


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``<name>_job`` functions in the batch and streaming modules, keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name)).items()
            jobs |= {
                name.removesuffix("_job"): job
                for name, job in members
                if name.endswith("_job")
            }
    return jobs


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]
