"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every reader resolves it to the same location."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder, without hidden files and markers; empty if there is no such folder."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def file_signatures(spark: SparkSession, table: str) -> dict[str, str]:
    """Map each data file of a table to its size and modification time, to detect rewrites without opening it."""
    files_df = spark.read.format("binaryFile").load(table)
    return dict(
        files_df.selectExpr(
            "path", "concat_ws(' ', length, unix_millis(modificationTime))"
        ).collect()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already; is another run writing there?")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if the path already exists."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


class ManagedFolder:
    """A uniquely named folder owned by this run. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = posixpath.join(parent, self.name)
        self._system, self._location = _resolve(spark, self.path)

    def discard(self) -> None:
        self._system.delete(self._location, True)

    def discard_all_but(self, names: Collection[str]) -> None:
        """Delete every entry in this folder that is not listed in `names`."""
        for status in self._system.listStatus(self._location):
            if status.getPath().getName() not in names:
                self._system.delete(status.getPath(), True)
