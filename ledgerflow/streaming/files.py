"""File-source helpers for streaming reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for ``path``, in whatever file system it is.

    The source lists a folder (new files in it are new input). A table stored as one Parquet file is turned into
    a pattern matching exactly that file, so its folder is listed without picking up any other file.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{path[:-1]}[{path[-1]}]" if files.exists(place) and files.getFileStatus(place).isFile() else path
