"""Small-file I/O through the Hadoop FileSystem API, using Spark's configuration."""

from pyspark.sql import SparkSession

from tillwatch.runtime import new_scratch_path


class HadoopPath:
    """A path on a Hadoop-compatible file system, such as a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._file_system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = (
            self._file_system.globStatus(self._new_path(self._root, pattern)) or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, relative_path: str) -> str:
        """Read a small text file under this directory."""
        stream = self._file_system.open(self._new_path(self._root, relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file under this directory. Fails if the file already exists."""
        stream = self._file_system.create(
            self._new_path(self._root, relative_path), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryHadoopDirectory(HadoopPath):
    """Context manager that creates a uniquely named directory under the shared directory and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = new_scratch_path(spark, "temporary")
        super().__init__(spark, self._path)

    def __enter__(self) -> str:
        self._file_system.mkdirs(self._root)
        return self._path

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._root, True)
