"""Staged directory replacement that deletes nothing and keeps a complete version readable if the job is interrupted.

The new version is staged under the sibling directory ``_unfinished``. The old version is moved to ``_standby`` as a
backup while the new one is renamed into place, then archived under ``_replaced``. Spark readers ignore all three.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from holdfast.sources import files

_BACKUP_DIR = "_standby"


def new_staging_path(parent: str) -> str:
    """Return a unique staging path for output that will be published under ``parent``."""
    return f"{parent}/_unfinished/{uuid.uuid4().hex}"


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path and publish it as ``target`` if the block exits without an error."""
    staging_path = new_staging_path(posixpath.dirname(target))
    yield staging_path
    publish(spark, staging_path, target)


def publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Add a success marker to a fully written staging directory and rename it to ``target``."""
    if not _has_success_marker(spark, staging_path):
        files.touch(spark, f"{staging_path}/{files.SUCCESS_MARKER}")
    backup_path = _sibling_path(target, _BACKUP_DIR)
    target_exists = files.exists(spark, target)
    if target_exists:
        _retire_backup(spark, target)
        files.move(spark, target, backup_path)
    try:
        files.move(spark, staging_path, target)
    except BaseException:
        if target_exists:
            files.move(spark, backup_path, target)
        raise
    _retire_backup(spark, target)


def find_published_path(spark: SparkSession, target: str) -> str | None:
    """Return the path of the latest committed version of ``target``, or ``None`` if there is none."""
    return next(
        (
            path
            for path in (target, _sibling_path(target, _BACKUP_DIR))
            if _has_success_marker(spark, path)
        ),
        None,
    )


def list_published_partitions(
    spark: SparkSession, parent: str, prefix: str
) -> list[str]:
    """Return the sorted partition values (after ``prefix``) under ``parent`` that have a committed version."""
    search_dirs = (parent, f"{parent}/{_BACKUP_DIR}")
    return sorted(
        {
            value
            for path in search_dirs
            for value in files.list_completed_partitions(spark, path, prefix)
        }
    )


def _sibling_path(target: str, sibling_dir: str) -> str:
    parent, name = posixpath.split(target)
    return f"{parent}/{sibling_dir}/{name}"


def _has_success_marker(spark: SparkSession, directory: str) -> bool:
    return files.exists(spark, f"{directory}/{files.SUCCESS_MARKER}")


def _retire_backup(spark: SparkSession, target: str) -> None:
    backup_path = _sibling_path(target, _BACKUP_DIR)
    if files.exists(spark, backup_path):
        files.move(
            spark,
            backup_path,
            f"{_sibling_path(target, '_replaced')}-{uuid.uuid4().hex}",
        )
