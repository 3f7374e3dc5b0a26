"""File system utilities that use the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file, including those in subdirectories."""
        if not self._files.exists(self._path):
            return []
        sizes, pending_dirs = [], [self._path]
        while pending_dirs:
            for entry in self._files.listStatus(pending_dirs.pop()):
                if entry.getPath().getName().startswith(("_", ".")):
                    continue
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                else:
                    sizes.append(entry.getLen())
        return sizes

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a file or subdirectory into `target`, which must not already contain that name."""
        if not self._files.rename(
            self._new_path(self._path, name), self._new_path(target._path, name)
        ):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")

    def mark(self, name: str) -> None:
        """Create an empty marker file; fail if it already exists."""
        self._files.create(self._new_path(self._path, name), False).close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file; fail if it already exists."""
        with closing(
            self._files.create(self._new_path(self._path, name), False)
        ) as file:
            file.write(text.encode())

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._new_path(self._path, name))) as file:
            return bytes(file.readAllBytes()).decode()

    def new_temporary_child(self) -> Folder:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the application exits."""
        child = Folder(self._spark, f"{self.path}/step_{uuid.uuid4().hex}")
        self._files.mkdirs(child._path)
        self._files.deleteOnExit(child._path)
        return child
