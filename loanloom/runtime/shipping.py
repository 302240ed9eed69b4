"""Distribute the library to the cluster so Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from loanloom.runtime.filesystem import StoragePath
from loanloom.runtime.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors, unless ``--py-files`` or an earlier call already did."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    archive_path = StoragePath(
        spark, f"{create_scratch_dir(spark, 'library')}/{_ARCHIVE_NAME}"
    )
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri())
