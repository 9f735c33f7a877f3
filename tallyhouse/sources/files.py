"""Read and write small control files on any file system available to Spark, using the session's credentials."""

import hashlib
import uuid

from pyspark.sql import SparkSession

_MAX_FIRST_LINE_LENGTH = 1 << 16


class Folder:
    """An append-only directory on a Hadoop file system. Existing files are never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def absolute_path(self) -> str:
        return self._file_system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._file_system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, name: str) -> str:
        """Read the first line of a text file, decompressing it if needed and stripping any byte order mark."""
        stream = self._file_system.open(self._child(name))
        try:
            codec_factory = (
                self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                    self._file_system.getConf()
                )
            )
            codec = codec_factory.getCodec(self._child(name))
            head = bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    _MAX_FIRST_LINE_LENGTH
                )
            )
        finally:
            stream.close()
        return b"".join(head.splitlines()[:1]).decode("utf-8-sig", errors="replace")

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def fingerprint(self) -> str:
        """Return a hash of file metadata for detecting changes to a directory tree or a single file."""
        entries = sorted(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in self._file_system.listStatus(self._location)
        )
        summary = self._file_system.getContentSummary(self._location)
        return hashlib.sha256(
            repr((entries, summary.getFileCount(), summary.getLength())).encode()
        ).hexdigest()

    def _child(self, name: str):
        return self._path_class(self._location, name)
