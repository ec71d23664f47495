"""Distribute this package to executors so their Python workers can import it."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from dailybars.runtime import folders
from dailybars.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_supplied_contexts = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and distribute it to executors, once per SparkContext.

    This is a no-op when running from an archive, since `--py-files` has already distributed it.
    """
    with _lock:
        if spark.sparkContext in _supplied_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(_PACKAGE_DIR.parent)),
                    source_file.read_bytes(),
                )
        path = folders.join(
            new_scratch_path(spark, "library"),
            f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
        )
        folders.touch(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
        _supplied_contexts.add(spark.sparkContext)
