"""Make this package importable by the Python workers on every executor."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from weakref import WeakSet

from pyspark.sql import SparkSession

from jobatlas.sources import storage

_SHIPPED_CONTEXTS = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors via the shared folder, once per application."""
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_sources(files(__package__), __package__):
            archive.writestr(name, source)
    path = f"{storage.new_work_path(spark, __package__)}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _SHIPPED_CONTEXTS.add(sc)


def _iter_module_sources(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
