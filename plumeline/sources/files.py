"""Utilities for Hadoop-compatible file systems and shared scratch space."""

import copy
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on HDFS, an object store or the local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def path(self) -> str:
        return self._root.toString()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def child(self, name: str) -> "Folder":
        child = copy.copy(self)
        child._root = self._path(name)
        return child

    def new_child(self, prefix: str) -> "OwnFolder":
        return OwnFolder(self, f"{prefix}{uuid.uuid4().hex}")

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._path(name))

    def size(self) -> int:
        """Return the total size of the folder in bytes, including subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it is missing or partly written."""
        if not self.exists(name):
            return ""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return ""
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_into(self, target: "Folder") -> None:
        """Move this folder's data into ``target``, preserving the files already there.

        An interrupted move can be resumed by calling this method again.
        """
        if not self.exists():
            return
        if target.exists():
            for name in self.names("[^_.]*"):
                self.child(name).move_into(target.child(name))
            return
        self._files.mkdirs(target._root.getParent())
        if not self._files.rename(self._root, target._root):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _path(self, name: str):
        return self._new_path(self._root, name) if name else self._root


class OwnFolder:
    """A folder created by the current run. Jobs never delete any other folders."""

    def __init__(self, parent: Folder, name: str):
        self.name = name
        self._files = parent._files
        self._path = parent._path(name)
        self.path = self._path.toString()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        # deleteOnExit only registers paths that already exist.
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """A new folder inside the shared one that the cluster names in ``spark.checkpoint.dir``."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _fallback_folder(spark)
    return Folder(spark, checkpoint_dir).new_child(f"plumeline-{label}-")


def _fallback_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plumeline-"))
    return sc.getCheckpointDir()
