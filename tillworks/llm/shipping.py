"""Distribute this package to Python workers on clusters where it is not installed."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillworks.runtime import new_checkpoint_path
from tillworks.sources import files

_PACKAGE = "tillworks"

_shipping_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to all current and future executors, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _sources(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        staging_dir = new_checkpoint_path(spark, "code")
        files.create_scratch_folder(spark, staging_dir)
        files.publish(
            spark, f"{staging_dir}/{_PACKAGE}-sources.zip", zip_buffer.getvalue()
        )
        spark.sparkContext.addPyFile(f"{staging_dir}/{_PACKAGE}-sources.zip")
        _shipped_contexts.add(spark.sparkContext)


def _sources(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
