"""File operations that Spark has no API for, on any Hadoop file system the session can access.

None of these functions deletes or overwrites a file.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"no such folder: {folder}")
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path that :func:`glob_paths` would list, if any, without fetching the others."""
    statuses = _glob(spark, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder. Return ``False`` if ``target`` already exists."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    return not file_system.exists(target_path) and file_system.rename(
        source_path, target_path
    )


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file atomically via a temporary file. Return ``False`` if ``path`` already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return move(spark, temp_path, path)
