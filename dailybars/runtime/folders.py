"""Path utilities for any file system that Spark supports, using the session's Hadoop configuration."""

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI, which resolves the same way on every node."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether `path` is `folder` or a descendant of it, comparing fully qualified URIs."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_filesystem(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    filesystem, hadoop_path = resolve_filesystem(spark, folder)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def mkdirs(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    filesystem, hadoop_path = resolve_filesystem(spark, folder)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, by default an empty marker."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    stream = filesystem.create(hadoop_path)
    stream.write(content)
    stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within one file system."""
    filesystem, hadoop_path = resolve_filesystem(spark, path)
    if not filesystem.rename(hadoop_path, resolve_filesystem(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    filesystem, hadoop_path = resolve_filesystem(spark, folder)
    filesystem.delete(hadoop_path, True)
