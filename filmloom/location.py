"""Path utilities for any file system that Spark is configured to access: local, HDFS or an object store."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_empty_file(self) -> None:
        self._system.create(self._path, False).close()

    def rename(self, name: str) -> None:
        """Rename the file within its parent folder."""
        if not self._system.rename(
            self._path, self._path.getParent().suffix(f"/{name}")
        ):
            raise OSError(f"Could not rename {self.uri} to {name}")


class ManagedFolder(Location):
    """A folder created and owned by the current run. A run may only delete folders that it owns."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} exists already")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast if the input path doesn't exist."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"Input not found: {path}")


def input_files(df: DataFrame) -> Sequence[str]:
    """Return a DataFrame's input files. The list stays in the JVM, so even a very long one is cheap to count."""
    return df._jdf.inputFiles()


def total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files at `uris`, as returned by `input_files`."""
    return sum(Location(spark, unquote(uri)).size() for uri in uris)


def validate_output_path(
    spark: SparkSession, folder: str, name: str, parts: tuple[str, ...] = ("part-",)
) -> str:
    """Return the output path `<folder>/<name>` after checking that it contains nothing but previous job output.

    `parts` lists the expected output filename prefixes; hidden files and marker files are ignored.
    """
    path = f"{folder}/{name}"
    unexpected = [
        entry
        for entry in Location(spark, path).names()
        if not entry.startswith((*parts, "_", "."))
    ]
    if unexpected:
        raise FileExistsError(
            f"Won't replace {path}: it holds {unexpected[0]}, which no job wrote there"
        )
    return path
