"""Folder operations on any Hadoop-compatible file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system scheme that Spark would use."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each entry name in a metadata folder to its modification time in seconds.

    Return an empty dict if the folder does not exist.
    """
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    return {
        entry.getPath().getName(): entry.getModificationTime() / 1000
        for entry in file_system.listStatus(hadoop_path)
    }


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, or overwrite it to update its modification time."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = _resolve(spark, source)
    if not file_system.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._file_system, self._location = _resolve(
            spark, f"{parent}/{label}-{uuid.uuid4().hex}"
        )
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"Could not create a folder in {parent}")
        self._file_system.deleteOnExit(self._location)
        self.name: str = self._location.getName()
        self.path: str = self._file_system.makeQualified(self._location).toString()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
