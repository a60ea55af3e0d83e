"""Folder listing and small-file I/O on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, file_path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` bytes from the start of a file, decompressing it based on its extension."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = hadoop.fs.Path(file_path)
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        return bytes(
            (stream if codec is None else codec.createInputStream(stream)).readNBytes(
                num_bytes
            )
        )
    finally:
        stream.close()


class Folder:
    """Hadoop FileSystem wrapper for a folder of write-once files, using the session's configuration."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def location(self) -> str:
        """The folder's fully qualified URI, which resolves the same way in any session."""
        return self._files.makeQualified(self._path_class(self._folder)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file exists in the folder."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if the folder does not exist."""
        folder = self._path_class(self._folder)
        entries = self._files.listStatus(folder) if self._files.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> str:
        """Read an entire file as UTF-8 text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._folder}/{name}")

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to another folder on the same file system, never overwriting an existing file."""
        if target.exists(name) or not self._files.rename(
            self._path(name), target._path(name)
        ):
            raise OSError(f"cannot move {self._folder}/{name} to {target._folder}")

    def _path(self, name: str):
        return self._path_class(f"{self._folder}/{name}")
