"""Hadoop FileSystem helpers for any storage that Spark can access, such as HDFS or an object store."""

from pyspark.sql import SparkSession


def list_visible_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist.

    Hidden entries, which Spark's readers skip, are excluded.
    """
    fs, path = _get_filesystem_and_path(spark, directory)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory for deletion when the application exits. Only use on directories this application created."""
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.deleteOnExit(path)


def _get_filesystem_and_path(spark: SparkSession, directory: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
