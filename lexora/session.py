"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import atexit
import contextlib
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_made: list[tuple[SparkSession, str]] = []
_here = threading.local()  # the scratch tables of the innermost ``passing_scratch`` of a thread


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Where that is unset, a folder in the warehouse, which is shared as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession) -> str:
    """A new path in the shared folder; what a job writes there goes when the process ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/lexora-table-{uuid.uuid4().hex}"
    _made.append((spark, path))
    if (made := getattr(_here, "made", None)) is not None:
        made.append((spark, path))
    return path


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a table that no later step reads; only paths from ``scratch_path`` are accepted."""
    _made.remove((spark, path))
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


@contextlib.contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete what this thread stores in scratch tables inside the block when it ends.

    For steps that write their result elsewhere; nothing that reads such a table may leave the block.
    """
    outer, _here.made = getattr(_here, "made", None), []
    try:
        yield
    finally:
        made, _here.made = _here.made, outer
        for table in made:
            if table in _made:  # else a step has deleted it already
                delete_scratch(*table)


@atexit.register
def _delete_all_scratch() -> None:
    for spark, path in list(_made):
        with contextlib.suppress(Exception):  # the JVM may have ended first
            delete_scratch(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later branches read the stored rows instead of recomputing them, and a lost
    executor costs a re-read, not a recomputation.  Parquet keeps nested
    columns compact, which the row-serialized RDD checkpoint does not.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_source(spark: SparkSession, reader, path: str):
    """A file stream over ``path``; a single file is read as its folder filtered to that name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
