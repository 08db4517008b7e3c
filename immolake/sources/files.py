"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def files_under(self, pattern: str) -> Iterator[tuple[str, str, int]]:
        """Recursively yield the URI, relative path and size of each file under a path or glob."""
        pending = [
            ("", entry) for entry in self._fs.globStatus(self._path(pattern)) or []
        ]
        while pending:
            rel_path, entry = pending.pop()
            if entry.isDirectory():
                children = self._fs.listStatus(entry.getPath())
                pending += [
                    (f"{rel_path}/{child.getPath().getName()}", child)
                    for child in children
                ]
            else:
                uri = entry.getPath().toUri().toString()
                yield uri, rel_path or uri[uri.rindex("/") :], entry.getLen()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def touch(self, path: str) -> None:
        """Create an empty file and its parent folders. Fails if the file exists."""
        self._fs.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove_own(self, folder: str, at_exit: bool = False) -> None:
        """Delete a folder created by this run, immediately or on application exit."""
        if at_exit:
            self._fs.deleteOnExit(self._path(folder))
        else:
            self._fs.delete(self._path(folder), True)
