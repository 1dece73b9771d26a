"""Helpers for restartable jobs on any Hadoop-compatible file system. None of them delete data."""

import logging
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Spark writes this file last, once every task's output is committed.
SUCCESS_MARKER = "_SUCCESS"

# Name prefixes of the files and directories that an interrupted Spark write can leave behind.
PARTIAL_WRITE_PREFIXES = ("part-", "_temporary", ".")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the entries directly under ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(status.getPath().getName() for status in statuses)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output directory already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def prepare_output_if_incomplete(spark: SparkSession, path: str) -> bool:
    """Return whether a restarted job still needs to write ``path``, moving any partial output first.

    Partial output is kept in a sibling directory for inspection. Any other content raises ``FileExistsError``.
    """
    if is_write_complete(spark, path):
        return False
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        if not all(
            name.startswith(PARTIAL_WRITE_PREFIXES) for name in list_dir(spark, path)
        ):
            raise FileExistsError(
                f"{path} exists and is not the output of an interrupted run"
            )
        backup_path = hadoop_path.suffix(f".incomplete-{uuid.uuid4().hex[:8]}")
        if not file_system.rename(hadoop_path, backup_path):
            raise OSError(f"could not set aside the incomplete folder {path}")
        logger.warning(
            "kept the incomplete folder %s as %s", path, backup_path.toString()
        )
    return True


def write_or_verify_marker(spark: SparkSession, path: str, line: str) -> None:
    """Write ``line`` to a marker file if none exists. Raise ``ValueError`` if it already holds a different line."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        existing_row = spark.read.text(path).first()
        if existing_row is not None and existing_row.value != line:
            raise ValueError(
                f"this run was begun with '{existing_row.value}', as {path} says, and cannot go on with '{line}'"
            )
        return
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(f"{line}\n".encode())
