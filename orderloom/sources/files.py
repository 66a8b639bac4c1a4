"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import re
import uuid

from pyspark.sql import SparkSession

# Entries Spark writes alongside shards: markers, checksums, staging folders and month partitions.
_NON_SHARD_PATTERN = (
    r"_SUCCESS|_temporary|__magic.*|\..*\.crc|\.spark-staging-.*|order_year=.*"
)


class Folder:
    """A folder identified by a path or URI, used for table marker files and manifests."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/") or "/"
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._self = self._to_path(self.path)
        self._fs = self._self.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._to_path(self._self, name)

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same on every node."""
        return self._fs.makeQualified(self._self).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._self)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._self)
        )

    def size(self) -> int:
        """Return the total size, in bytes, of all files under the folder."""
        return self._fs.getContentSummary(self._self).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a file."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} already exists")


class NewFolder(Folder):
    """A uniquely named folder under `parent`. Only folders of this type support deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"orderloom-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._self, True)


class TemporaryFolder(NewFolder):
    """A new, empty folder that is deleted when Spark exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._fs.mkdirs(self._self)
        self._fs.deleteOnExit(self._self)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._self)


def require_replaceable(spark: SparkSession, path: str, file_format: str) -> None:
    """Raise if `path` contains anything but previous output, since an overwrite would delete it."""
    for name in Folder(spark, path).names():
        if not re.fullmatch(
            rf"part-.*\.{file_format}(\.\w+)?|{_NON_SHARD_PATTERN}", name
        ):
            raise FileExistsError(
                f"{path} holds {name}, so it is not a {file_format} output"
            )
