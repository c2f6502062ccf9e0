"""Basic file operations on any Hadoop-compatible file system that Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_SIGN = re.compile(r"[][*?{}\\]")
_ESCAPED = r"\\\g<0>"


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, child: str) -> "Location":
        """Resolve `child` against this directory. An absolute path is used as is."""
        return Location(self._spark, self._new_path(self._path, child).toString())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time, for detecting rewrites."""
        status = self._fs.getFileStatus(self._path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def count_files(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._path.suffix(f"/{pattern}")))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._fs.globStatus(
            self._new_path(
                f"{_GLOB_SIGN.sub(_ESCAPED, self._path.toString())}/{pattern}"
            )
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Raises `FileExistsError` if it already exists.

        Only HDFS rejects the second of two concurrent renames. On local disks and object stores both can succeed, so
        concurrent writers are not safe there.
        """
        temp_file = self / f"../_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
