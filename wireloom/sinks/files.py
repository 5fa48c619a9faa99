"""Small-file I/O and directory listings on any file system accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._to_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.path(name)))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names in ``directory`` that match a glob pattern."""
        matches = self._files.globStatus(
            self._to_path(self.path(f"{directory}/{pattern}"))
        )
        return sorted(status.getPath().getName() for status in matches or ())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._to_path(self.path(name))
        temp_path = self._to_path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))
