"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory path, in the format accepted by ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._spark = spark
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every cluster node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def subfolders(self) -> list[str]:
        """Return the sorted subdirectory names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path)
            if entry.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entry_count(self) -> int:
        """Count the files and directories directly under this path, or return 0 if it does not exist."""
        return len(self._fs.listStatus(self._path)) if self.exists() else 0

    def file_count(self) -> int:
        """Count files recursively, or return 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._path).getFileCount()
            if self.exists()
            else 0
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def replace_text(self, text: str) -> None:
        """Write to a temporary file and rename it into place, so readers never see a partial write."""
        temp_file = StoragePath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}.tmp"
        )
        temp_file.write_text(text)
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(temp_file._path, self._path, rename_options)

    def create_temporary_folder(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._fs.delete(self._path, True)


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
