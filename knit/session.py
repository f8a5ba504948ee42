"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_made: ContextVar[list[str] | None] = ContextVar("folders made by the current step", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there.  The folder must be visible to every executor, so it is
    read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting) and never invented here.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder is set: call spark.sparkContext.setCheckpointDir(<shared path>) "
            "or set spark.checkpoint.dir"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run's outputs."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh scratch folder and read back, for steps that read it several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made earlier in the same run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_removed(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end, the scratch folders that were made inside.

    For steps whose results are written elsewhere by then: what they built on
    the way no longer fills the shared folder.
    """
    token = _made.set([])
    try:
        yield
    finally:
        for path in _made.get():
            remove_folder(spark, path)
        _made.reset(token)
