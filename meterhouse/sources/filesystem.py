"""Directory operations on the Hadoop file system that Spark resolves for a path."""

from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{}"})


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(root)
        # Fully qualified URI, so it resolves the same way on every node.
        self.uri: str = self._root.toString()
        self._is_temporary = False

    def exists(self, relative_path: str = ".") -> bool:
        return self._system.exists(self._resolve(relative_path))

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        self._system.deleteOnExit(self._root)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete the directory created by `create_temporary` without waiting for application exit."""
        if not self._is_temporary:
            raise PermissionError(f"{self.uri} was not made as a temporary folder")
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)
        self._is_temporary = False

    def size_bytes(self) -> int:
        """Return the total size of all files under the directory, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._root).getLength()
            if self.exists()
            else 0
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a Hadoop glob pattern."""
        matches = self._system.globStatus(
            self._path_class(f"{self.uri.translate(_GLOB_ESCAPES)}/{pattern}")
        )
        return [
            match.getPath().toString().removeprefix(f"{self.uri}/")
            for match in matches or ()
        ]

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist and may be a full URI on the same file system."""
        destination = self._resolve(target)
        if self._system.exists(destination):
            raise FileExistsError(destination.toString())
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._resolve(source), destination):
            raise OSError(f"Could not move {source} to {target} in {self.uri}")

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._system.create(self._resolve(relative_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self, relative_path: str):
        return self._path_class(self._root, relative_path)
