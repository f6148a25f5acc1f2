"""Ships this package to the executors, so it only needs to be installed on the driver."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from feedlake.runtime import files
from feedlake.runtime.workspace import scratch_folder

_PACKAGE = __name__.partition(".")[0]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the Python workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _modules(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source.read_bytes())
        path = files.qualify_path(
            spark, f"{scratch_folder(spark)}/{_PACKAGE}-modules.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
