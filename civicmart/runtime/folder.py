"""Directory listing and marker file I/O on any file system that Spark can access."""

from pyspark.sql import SparkSession

from civicmart.errors import NoCommittedWriteError

SUCCESS_MARKER = "_SUCCESS"

# Committed writes are detected by the _SUCCESS marker, so request it even where it is disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return an entry's fully qualified path, for use with Spark readers and writers."""
        return f"{self.location}/{name}"

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._new_path(self.path(pattern))) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._new_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._new_path(self.path(name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text_at_once(self, name: str, text: str) -> None:
        """Create a small file atomically by renaming a temporary file. The name must be unique."""
        temp_name = f"_{name}.draft"
        self.write_text(temp_name, text)
        if not self._fs.rename(
            self._new_path(self.path(temp_name)), self._new_path(self.path(name))
        ):
            raise OSError(f"Could not create {self.path(name)}.")

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted when the application exits."""
        path = self._new_path(self.path(name))
        if self._fs.exists(path):
            raise FileExistsError(self.path(name))
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return self.path(name)

    def next_write(self, write_type: str) -> str:
        """Return an unused subdirectory name that sorts after all writes, committed or not."""
        write_ids = [
            int(name.removeprefix("write=").split("-")[0])
            for name in self.find("write=*")
        ]
        return f"write={max(write_ids, default=0) + 1:08d}-{write_type}"

    def finished_writes(self) -> list[str]:
        """List the subdirectories of committed writes, oldest first."""
        return [name.split("/")[0] for name in self.find(f"write=*/{SUCCESS_MARKER}")]

    def last_finished_write(self) -> str:
        """Return the latest committed write, or raise ``NoCommittedWriteError`` if none exists."""
        writes = self.finished_writes()
        if not writes:
            raise NoCommittedWriteError(self.location)
        return writes[-1]
