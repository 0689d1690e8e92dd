"""Distribute this library so that Python tasks can import it on executors where it is not installed."""

import functools
import io
import threading
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from campaignlake.storage.files import write_file
from campaignlake.storage.scratch import create_temp_folder

_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library to the executors once, unless it was already provided as a ``--py-files`` archive."""
    with _SHIP_LOCK:
        _add_library_archive(spark.sparkContext)


@functools.cache
def _add_library_archive(spark_context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    spark = SparkSession.active()
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = f"{create_temp_folder(spark, 'library')}/{package_dir.name}.zip"
    write_file(spark, archive_path, buffer.getvalue())
    spark_context.addPyFile(archive_path)
