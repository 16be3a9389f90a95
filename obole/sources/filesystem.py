"""Listing and small-file I/O on any Hadoop-compatible file system. Never deletes files."""

from contextlib import closing

from pyspark.sql import SparkSession


def split_path(path: str) -> tuple[str, str]:
    """Split a path or URL into its parent folder and base name."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    return folder or separator or ".", name


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order, non-recursively."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._child(name))

    def read(self, name: str) -> bytes:
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def first_line(self, name: str) -> bytes | None:
        """Return a file's first line without the line terminator, or None if the file is empty."""
        java_io = self._jvm.java.io
        with closing(self._system.open(self._child(name))) as stream:
            reader = java_io.BufferedReader(
                java_io.InputStreamReader(stream, "ISO-8859-1")
            )
            line = reader.readLine()
        return None if line is None else line.encode("latin-1")

    def create(self, name: str, content: bytes) -> None:
        """Write a new file; fail if it already exists."""
        with closing(self._system.create(self._child(name), False)) as stream:
            stream.write(content)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder within this folder; fail if the target already exists."""
        target = self._child(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._child(name), target
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self._path}")

    def stamps(self) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each direct child, keyed by name."""
        entries = (
            self._system.listStatus(self._path)
            if self._system.exists(self._path)
            else []
        )
        return {
            e.getPath().getName(): (e.getLen(), e.getModificationTime())
            for e in entries
        }

    def _child(self, name: str):
        return self._path_type(self._path, f"./{name}")
