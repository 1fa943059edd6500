"""Hadoop FileSystem API wrapper for file operations that Spark's readers and writers do not provide."""

from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer option that forces a success marker even if markers are disabled on the cluster.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Fingerprint(NamedTuple):
    """Metadata used to detect whether a file or folder was overwritten or appended to."""

    files: int
    size: int
    modified: int


class FileSystem:
    """File operations on string paths with any URI scheme that the session is configured for."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_complete(self, path: str) -> bool:
        """Return whether the path is a single file or a folder with a success marker."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path) or self.exists(f"{path}/{SUCCESS_MARKER}")

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def fingerprint(self, path: str) -> Fingerprint:
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        # Object stores have no reliable modification time for folders, so prefer that of the success marker.
        marker = self._path(f"{path}/{SUCCESS_MARKER}")
        mtime_path = (
            marker if fs.isDirectory(hadoop_path) and fs.exists(marker) else hadoop_path
        )
        mtime = fs.getFileStatus(mtime_path).getModificationTime()
        return Fingerprint(summary.getFileCount(), summary.getLength(), mtime)

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a new, uniquely named folder that is removed when the application ends."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode())
