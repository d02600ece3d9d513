"""Runnable jobs: functions that take ``(spark, input_dir)`` and return their main result as a DataFrame.

Jobs that write outputs also take ``output_dir``. Each output is a Parquet subdirectory, overwritten on rerun. If
``output_dir`` is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with DuckDB reference queries that the tests compare results against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "datasets",
    "extracts",
    "households",
    "screening",
    "modelling",
    "baskets",
    "trips",
    "products",
    "segments",
    "marketing",
    "streams",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
