"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists, even as an empty directory."""
        return self._files.exists(self._root)

    def file_size(self) -> int | None:
        """Return the size in bytes if the path is a single file, otherwise None."""
        return (
            self._files.getFileStatus(self._root).getLen()
            if self._files.isFile(self._root)
            else None
        )

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._new_path(self._root, name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the directory."""
        if not self._files.rename(
            self._new_path(self._root, name), self._new_path(self._root, new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
