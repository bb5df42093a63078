"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any path that Spark can read. Only folders
created by the current process can be deleted through this module.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

_temp_paths: set[str] = set()


class Folder:
    """A path on a file system shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers without the Hadoop configuration."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes if the path is a file, otherwise None."""
        is_file = self._system.isFile(self._path)
        return self._system.getFileStatus(self._path).getLen() if is_file else None

    def total_size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        self._system.createNewFile(self._path)

    def move_to(self, target: Folder) -> None:
        """Move the folder with a single rename. The target must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def own_folders(self) -> list[str]:
        """Return the paths under this folder that ``remove_if_own`` would delete."""
        return [path for path in list(_temp_paths) if path.startswith(f"{self.path}/")]

    def remove_if_own(self) -> None:
        """Delete the folder if the current process created it and marked it as disposable."""
        if self.path in _temp_paths:
            self._system.delete(self._path, True)
            _temp_paths.remove(self.path)


class TempFolder(Folder):
    """A randomly named temporary folder, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.delete(self._path, True)

    def move_to(self, target: Folder, disposable: bool = False) -> None:
        """Rename the folder. If ``disposable``, this process may later delete it at its new path."""
        super().move_to(target)
        if disposable:
            _temp_paths.add(target.path)

    def keep_until_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        self._system.deleteOnExit(self._path)


def create_staging_folder(parent: Folder) -> TempFolder:
    """Return a folder for staging writes before renaming into ``parent``. Spark's readers ignore it."""
    return TempFolder(parent.spark, parent.path, "_staging")
