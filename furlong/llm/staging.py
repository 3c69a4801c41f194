"""Intermediate tables that outlive the executors that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from furlong.session import ensure_checkpoint_dir, fresh_subdir

#: Folders written by this process; only these may be discarded.
_made: dict[str, object] = {}


def _file_system(spark, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later plans start from the stored rows, so a lost executor repeats only
    the work after this point. The folder is removed when the session's JVM
    exits, or earlier by :func:`discard`. Returns the stored rows and their
    folder.
    """
    spark = df.sparkSession
    path = fresh_subdir(ensure_checkpoint_dir(spark), label)
    df.write.parquet(path)
    hadoop_path, fs = _file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    _made[path] = True
    return spark.read.schema(df.schema).parquet(path), path


def discard(df: DataFrame, *paths: str) -> None:
    """Remove staged folders that no plan needs any more."""
    for path in paths:
        if _made.pop(path, None):
            hadoop_path, fs = _file_system(df.sparkSession, path)
            fs.delete(hadoop_path, True)
