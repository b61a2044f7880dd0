"""File operations missing from the DataFrame API, for any file system in the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def partitions(self, directory: str, column: str) -> list[int]:
        """List the values of an integer partition column from its directory names, in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names(directory)
            if name.startswith(prefix)
        )

    def matches(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._system.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created in this run."""
        self._system.delete(self._path(directory), True)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique staging path under `parent_dir` and delete anything left unpublished on exit.

        The name starts with an underscore, so readers of `parent_dir` skip it.
        """
        staging_dir = f"{parent_dir}/_staged-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self.remove_own(staging_dir)

    def publish(self, staging_dir: str, target_dir: str) -> bool:
        """Rename a fully written staging directory to `target_dir` so that all its files become visible at once.

        If the target exists, leave the staging directory in place and return False. On file systems with atomic
        directory renames, exactly one of several concurrent writers to the same target succeeds.
        """
        source = self._path(staging_dir)
        destination = self._path(target_dir)
        if self._system.exists(destination):
            return False
        if not self._system.rename(source, destination):
            if self._system.exists(destination):
                return False
            raise OSError(f"could not rename {staging_dir} to {target_dir}")
        # If the target was created after the check above, Hadoop moves the source into it instead of failing.
        nested_path = self._path(destination, source.getName())
        if self._system.exists(nested_path):
            self._system.rename(nested_path, source)
            return False
        return True
