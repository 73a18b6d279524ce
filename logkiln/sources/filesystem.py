"""Directory listings and marker files on any storage Spark can access: HDFS, S3 or local disk."""

from copy import copy

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\{}[]*?,"})


class Location:
    """A path in a Hadoop file system. `str()` returns its fully qualified URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._parse(path)
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "Location":
        return self.with_suffix(f"/{name}")

    def with_suffix(self, suffix: str) -> "Location":
        """Return a new location with `suffix` appended to this path."""
        location = copy(self)
        location._uri = self._uri.rstrip("/") + suffix
        location._path = self._parse(location._uri)
        return location

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether a glob pattern matches anything under this directory."""
        return bool(self._glob(pattern))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        uris = (entry.getPath().toString() for entry in self._glob(pattern))
        return ["/".join(uri.split("/")[-depth:]) for uri in uris]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_bytes(self, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or up to `max_bytes` from the start of any file."""
        stream = self._system.open(self._path)
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, target: "Location") -> None:
        """Move this file to `target`. A source that no longer exists is not an error."""
        try:
            self._system.mkdirs(target._path.getParent())
            moved = self._system.rename(self._path, target._path)
        except Py4JJavaError:
            if self.exists():
                raise
        else:
            if not moved and self.exists():
                raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in the current run."""
        self._system.delete(self._path, True)

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so Spark's readers treat it literally."""
        return self._uri.translate(_GLOB_ESCAPES)

    def as_stream_source(self) -> str:
        """Return a path for `readStream`, which accepts a directory or glob but not a plain file."""
        if not self.is_file():
            return self.as_pattern()
        parent, name = self.as_pattern().rsplit("/", 1)
        return f"{parent}/{{{name}}}"

    def _glob(self, pattern: str) -> list:
        return (
            self._system.globStatus(self._parse(f"{self.as_pattern()}/{pattern}")) or []
        )
