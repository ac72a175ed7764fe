"""Small-file operations through the Hadoop FileSystem that Spark resolves for a path."""

import re
from collections.abc import Callable
from fnmatch import fnmatchcase

from pyspark import SparkContext
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/") or "/"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the absolute local path, or ``None`` if the path is not on the local file system."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def files_named(self, pattern: str) -> list[str]:
        """Recursively list the URIs of files whose names match a glob pattern, including hidden files Spark skips."""
        jvm, level_glob, matches = self._spark._jvm, f"{escape_glob(self._text)}/*", []
        hadoop = jvm.org.apache.hadoop.fs
        while statuses := self._system.globStatus(hadoop.Path(level_glob)):
            # Fetch all paths at this depth from the JVM in one call.
            paths = (
                jvm.scala.Predef.genericWrapArray(hadoop.FileUtil.stat2Paths(statuses))
                .mkString("\0")
                .split("\0")
            )
            matches += [
                statuses[i]
                for i, path in enumerate(paths)
                if fnmatchcase(path.rpartition("/")[2], pattern)
            ]
            level_glob += "/*"
        return [
            status.getPath().toUri().toString() for status in matches if status.isFile()
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create the directory, which must not exist yet, and return a cleanup callback.

        The directory is deleted when the callback is invoked or the application exits.
        """
        if self.exists():
            raise FileExistsError(f"{self._text} exists already.")
        self.make_folder()
        self._system.deleteOnExit(self._path)

        def cleanup() -> None:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)

        return cleanup

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to the file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Rename the file or directory to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target._text} exists already.")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self._text} to {target._text}.")
