"""Directory operations on Spark's configured file system. No table rows are read or written."""

import uuid

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores a file or directory with this name."""
    return name.startswith(("_", "."))


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_of(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._entry("")).toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self.has("")

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._entry(name))

    def _listing(self, subdir: str):
        return self._files.listStatus(self._entry(subdir)) if self.has(subdir) else []

    def entries(self, subdir: str = "") -> list[str]:
        """List sorted entry names, including hidden ones; empty if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._listing(subdir))

    def names(self, subdir: str = "") -> list[str]:
        """List the names of the entries that are visible to Spark."""
        return [name for name in self.entries(subdir) if not is_hidden(name)]

    def any_entry(self, subdir: str) -> str | None:
        """Return the relative path of an arbitrary entry in `subdir`, or None if there are none."""
        statuses = self._listing(subdir)
        return f"{subdir}/{statuses[0].getPath().getName()}" if len(statuses) else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._entry("")).getLength()

    @staticmethod
    def staging_name() -> str:
        """Generate a unique name, hidden from readers, for an in-progress write."""
        return f".staging-{uuid.uuid4().hex}"

    def publish(self, staged_name: str, name: str) -> None:
        """Commit a staged file or directory to its final name with a single rename."""
        target = self._entry(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(staged_name), target
        ):
            raise OSError(f"Could not publish {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        staged_name = self.staging_name()
        stream = self._files.create(self._entry(staged_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staged_name, name)
