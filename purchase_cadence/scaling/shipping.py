"""Makes this package importable in the executors' Python workers, whether or not it is installed there."""

import io
import uuid
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from purchase_cadence.scaling.workspace import get_checkpoint_dir
from purchase_cadence.sources.filesystem import Folder

PACKAGE = __name__.partition(".")[0]

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to all current and future executors, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, resources.files(PACKAGE), PACKAGE)
    folder = Folder(spark, get_checkpoint_dir(spark))
    zip_name = f"{PACKAGE}-{uuid.uuid4().hex}.zip"
    folder.create(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
