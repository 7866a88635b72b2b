"""Distribute this library to the executors so that their Python workers can import it."""

import io
import weakref
import zipfile
from importlib import resources
from threading import Lock

from pyspark.sql import SparkSession

from cohortmill.sources.storage import (
    qualify_path,
    join_path,
    create_scratch_folder,
    write_bytes,
)

_shipped_contexts = weakref.WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed on them."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            scratch_dir = create_scratch_folder(spark, "library", lasting=True)
            zip_path = qualify_path(
                spark, join_path(scratch_dir, "cohortmill-executors.zip")
            )
            write_bytes(spark, zip_path, _zip_modules())
            spark.sparkContext.addPyFile(zip_path)
            _shipped_contexts.add(spark.sparkContext)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    directories = [("cohortmill", resources.files("cohortmill"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
