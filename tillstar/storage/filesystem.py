"""Directory and small-file operations for any Hadoop-compatible file system."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path on shared storage. Deletes and overwrites are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, same_fs_as: "Location | None" = None
    ):
        """Wrap `path`, reusing the connection of `same_fs_as`, a location on the same file system."""
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._beside = same_fs_as

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self._text}/{child}", self)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._text.rpartition("/")[0] or ".", self)

    def absolute(self) -> "Location":
        """Return the fully qualified location, including its scheme."""
        return Location(
            self._spark, self._files.makeQualified(self._path).toString(), self
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def required(self) -> "Location":
        """Return this location, or raise if it is missing. Spark reads some missing sources as empty."""
        if not self.exists():
            raise FileNotFoundError(self._text)
        return self

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically write `text` to a new file. Fails if the file already exists."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        if self._beside:
            return self._beside._files
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())
