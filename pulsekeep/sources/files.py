"""Folder operations on any Hadoop-compatible file system. Only temporary folders are ever deleted."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. ``folder / name`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat them literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def address(self) -> tuple[str, str, str]:
        """The URI scheme, authority (host or bucket) and absolute path."""
        fs, path = self._locate(self.path)
        uri = (
            fs.resolvePath(path) if fs.exists(path) else fs.makeQualified(path)
        ).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/")

    def exists(self) -> bool:
        fs, path = self._locate(self.path)
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        fs, path = self._locate(self.path)
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        fs, path = self._locate(self.path)
        fs.mkdirs(path)

    def is_file(self) -> bool:
        fs, path = self._locate(self.path)
        return fs.isFile(path)

    def find(self, glob_pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``*/part-*``."""
        fs, path = self._locate(f"{self.pattern}/{glob_pattern}")
        statuses = fs.globStatus(path)
        if not statuses:
            return []
        # Concatenate in the JVM, since fetching thousands of paths individually over Py4J takes seconds.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        matches = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
        depth = glob_pattern.count("/") + 1
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def write_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file, which must not already exist."""
        fs, path = self._locate(f"{self.path}/{name}")
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        fs, path = self._locate(f"{self.path}/{name}")
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_joined(
        self, name: str, parts: Sequence[str | tuple["Folder", int]]
    ) -> None:
        """Concatenate strings and the first ``n`` bytes of each ``(file, n)`` into a new file, in constant memory."""
        fs, path = self._locate(f"{self.path}/{name}")
        with closing(fs.create(path, False)) as output_stream:
            for part in parts:
                if isinstance(part, str):
                    output_stream.write(part.encode())
                else:
                    part_fs, part_path = self._locate(part[0].path)
                    with closing(part_fs.open(part_path)) as input_stream:
                        self._java("org.apache.commons.io.IOUtils").copyLarge(
                            input_stream, output_stream, 0, part[1]
                        )

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subfolder and delete it recursively on exit."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            fs, path = self._locate(folder.path)
            fs.delete(path, True)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def _locate(self, location: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
        path = self._java("org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
