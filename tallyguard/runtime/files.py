"""Basic file operations for any Hadoop-compatible file system."""

from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class Folder:
    """A folder on HDFS, an object store or a local disk. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        hadoop_path, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._location = hadoop_path(path)
        self._files = self._location.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        return self._files.exists(self._location)

    def names(self) -> set[str]:
        """Return the names of the folder's entries, or an empty set if it does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return {entry.getPath().getName() for entry in entries}

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._files.create((self / name)._location, False).close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A folder with a unique random name. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder and its contents recursively."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits. It must already exist."""
        self._files.deleteOnExit(self._location)
