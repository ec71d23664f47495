"""Staged directory overwrites: the target is replaced only after the new version is fully written.

The new version is staged under `_pending` and renamed into place. The previous version is backed up to
`_replaced` and left for its owner to clean up, unless the current run wrote it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from dailybars.runtime import folders

PENDING, REPLACED = "_pending", "_replaced"

# Directories published by this run, mapped to their fingerprint at the time (child names, file count and bytes).
_own_folders: dict[str, tuple] = {}


def swap_in(
    spark: SparkSession, staging_path: str, path: str, backup_root: str
) -> None:
    """Rename a fully written directory to `path`, first moving any existing version under `backup_root`."""
    parent, _, name = path.rpartition("/")
    if not folders.exists(spark, path):
        folders.mkdirs(spark, parent)
        folders.rename(spark, staging_path, path)
        return
    is_owned_by_run = path in _own_folders and _own_folders.pop(
        path
    ) == _folder_fingerprint(spark, path)
    backup_path = folders.join(
        backup_root, f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    folders.mkdirs(spark, backup_root)
    folders.rename(spark, path, backup_path)
    try:
        folders.rename(spark, staging_path, path)
    except Exception:
        folders.rename(spark, backup_path, path)
        raise
    if is_owned_by_run:
        folders.remove(spark, backup_path)


def mark_owned_by_run(spark: SparkSession, path: str) -> None:
    """Record that this run wrote the entire directory, so no backup is kept if the same run replaces it."""
    _own_folders[path] = _folder_fingerprint(spark, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` on success. If the block raises, `path` is left unchanged."""
    path = folders.qualify_path(spark, path)
    parent, _, name = path.rpartition("/")
    staging_path = folders.join(parent, PENDING, f"{name}-{uuid.uuid4().hex}")
    try:
        yield staging_path
    except BaseException:
        folders.remove(spark, staging_path)
        raise
    swap_in(spark, staging_path, path, folders.join(parent, REPLACED))
    mark_owned_by_run(spark, path)


def _folder_fingerprint(spark: SparkSession, path: str) -> tuple:
    return folders.list_children(spark, path), folders.disk_usage(spark, path)
