"""Partitioned Parquet sinks and trailing-window scans."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import require_output_root


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists at ``path``.

    Dynamic partition overwrite moves finished folders into place and writes
    no ``_SUCCESS`` marker, so the folder itself is the sign of a table.
    """
    folder, fs = _hadoop(spark, path)
    return bool(fs.exists(folder))


def _hadoop(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def spread(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows dealt out so that writing tasks share the folders.

    A day is a small, bounded amount, so whole days are spread over as many tasks
    as the session shuffles to. Folders without a date can be large; adaptive
    execution splits those and packs small ones together.
    """
    if "date" not in partition_by:
        return df.hint("rebalance", *partition_by) if partition_by else df
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *partition_by)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      sort_within: Sequence[str] = ()) -> DataFrame:
    """Replace only the ``partition_by`` values of ``path`` that ``df`` holds.

    Dynamic partition overwrite makes a rerun with the same input idempotent
    and leaves other values alone. Returns the table read back in ``df``'s shape.
    """
    out = spread(df, partition_by)
    # Rows of a folder must lie together, or a task keeps opening files.
    order = dict.fromkeys([*partition_by, *(c for c in sort_within if c in out.columns)])
    if sort_within:
        out = out.sortWithinPartitions(*order)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path))
    return read_partitioned(df.sparkSession, path, df)


#: Folder inside a table where its next rows wait; readers skip such names.
WAITING = "_replacing"


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       sort_within: Sequence[str] = ()) -> None:
    """Replace folders of a table that ``df`` itself may read, surviving a crash.

    The new rows are stored whole inside the table before any folder is
    replaced, and go only when all folders are in place. A run that stops in
    between leaves them for :func:`finish_replacing`.
    """
    spark = df.sparkSession
    waiting = f"{path}/{WAITING}/{uuid.uuid4().hex}"
    df.write.parquet(waiting)
    write_partitioned(spark.read.schema(df.schema).parquet(waiting), path, partition_by, sort_within)
    folder, fs = _hadoop(spark, waiting)
    fs.delete(folder, True)


def finish_replacing(spark: SparkSession, path: str, schema, partition_by: Sequence[str]) -> int:
    """Complete replacements that an earlier run left unfinished; returns their number.

    Call it before reading a table that :func:`replace_partitions` changes. The
    rows stay where they are, marked as done, since another run wrote them.
    """
    folder, fs = _hadoop(spark, f"{path}/{WAITING}")
    if not fs.exists(folder):
        return 0
    done = 0
    # Oldest first, so that later rows win.
    for status in sorted(fs.listStatus(folder), key=lambda f: f.getModificationTime()):
        left = status.getPath().toString()
        whole, finished = (_hadoop(spark, f"{left}/{name}")[0] for name in ("_SUCCESS", "_REPLACED"))
        if fs.exists(whole) and not fs.exists(finished):
            write_partitioned(spark.read.schema(schema).parquet(left), path, partition_by)
            fs.create(finished).close()
            done += 1
    return done


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by :func:`write_partitioned` in ``like``'s shape."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def source_tag(source: str) -> str:
    """Short name of an input folder, which keeps its tables apart from others."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]


def table_folder(spark: SparkSession, base_dir: str, table: str) -> str:
    """Default folder of a table made from ``base_dir``."""
    return f"{require_output_root(spark).rstrip('/')}/{table}-{source_tag(base_dir)}"


def write_table(spark: SparkSession, base_dir: str, df: DataFrame, table: str,
                partition_by: Sequence[str], sort_within: Sequence[str] = (),
                path: str | None = None) -> DataFrame:
    """Write ``df``, made from the tables in ``base_dir``, as ``table`` and return
    the stored rows.

    Tables made from other inputs have folders of their own, so a job never
    returns their rows."""
    return write_partitioned(df, path or table_folder(spark, base_dir, table), partition_by, sort_within)


def trailing_days(df: DataFrame, end_date, days: int = 90,
                  date_col: str = "date") -> DataFrame:
    """Rows whose date lies in the ``days`` days ending on ``end_date``,
    inclusive. On a table partitioned by date this prunes partitions."""
    end = F.lit(end_date).cast("date")
    return df.filter(F.col(date_col).between(F.date_sub(end, days - 1), end))
