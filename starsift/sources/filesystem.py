"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can write to.
"""

import copy
import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def below(self, name: str) -> "Folder":
        """Return the named subdirectory, which does not have to exist."""
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._entry(name)
        return child

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        # Fetch the listing as a single string to avoid three JVM calls per entry.
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def create_marker(self, name: str, content: str = "") -> bool:
        """Atomically create a small marker file. Return False if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        temp_path = self._entry(temp_name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        try:
            if self._files.getUri().getScheme() != "file":
                return not self.has(name) and self._files.rename(
                    temp_path, self._entry(name)
                )
            # A local rename would overwrite a concurrent writer's marker; a hard link fails instead.
            local_dir = self._files.makeQualified(self._path).toUri().getPath()
            os.link(f"{local_dir}/{temp_name}", f"{local_dir}/{name}")
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)

    def read_marker(self, name: str) -> str:
        """Return the contents of a marker file."""
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")
