"""Intermediate results materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.folder import Folder, TemporaryFolder, escape_glob

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    As for Spark's own checkpoints, a path without a scheme is on the default file system, which
    may be a shared mount. Only a local session, whose executors share its disk, falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path in a directory that this application creates and deletes on exit."""
    root = get_checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = TemporaryFolder(Folder(spark, root)).path
    return (
        Folder(spark, _scoped_folder.get() or _application_folders[root]) / uuid4().hex
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in a ``with`` block on exit. Intended for long-running jobs."""
    folder = TemporaryFolder(Folder(spark, get_checkpoint_root(spark)))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint. Parquet also supports column pruning and gives
    Spark the actual data size for choosing downstream join strategies.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
