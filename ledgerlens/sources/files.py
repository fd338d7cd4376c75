"""File system helpers built on the Hadoop API, so they work with any compatible storage."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Spark writes this marker after all of a dataset's part files are committed.
SUCCESS_MARKER = "_SUCCESS"

_WRITTEN_BY_SPARK = ("part-", SUCCESS_MARKER, "_temporary", "spark-staging-")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``, so a catalog won't resolve it against its warehouse."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the success marker's modification time in epoch milliseconds, or None if absent."""
    fs, marker = _get_filesystem_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def require_safe_to_overwrite(
    spark: SparkSession, path: str, also: Sequence[str] = ()
) -> str:
    """Return ``path`` if it is unused or contains only Spark output; otherwise raise.

    Spark's overwrite mode deletes everything in the target directory, so a mistyped path could
    destroy unrelated data. ``also`` lists additional allowed name prefixes.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) and get_completion_time(spark, path) is None:
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if not name.removeprefix(".").startswith((*_WRITTEN_BY_SPARK, *also)):
                raise FileExistsError(f"not replacing {path}, which holds {name}")
    return path


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subdirectories; empty if ``folder`` does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def isolated_staging_options() -> dict[str, int]:
    """Return writer options that give an append its own staging directory.

    By default all writes share one, so the next append would commit files left behind by a
    killed application.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
