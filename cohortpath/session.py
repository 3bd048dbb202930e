"""Where jobs keep checkpoints and stored tables.

Both live in the shared folder the cluster names in ``spark.checkpoint.dir``, so
they survive the loss of any executor. The library never picks a local
temporary folder: if the setting is missing, it raises.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "cohortpath.store.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The configured ``spark.checkpoint.dir``, also registered on the SparkContext."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder for stored result tables: ``cohortpath.store.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/cohortpath-store"


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_root(spark), *parts])


def job_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stored-table folder of one job for one input folder."""
    return store_path(spark, input_slug(tables_dir), name)


def input_slug(tables_dir: str) -> str:
    """Short stable name of an input folder, so stored tables of different inputs never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


_SCOPES: list[list[str]] = []


@contextlib.contextmanager
def stage_scope(spark: SparkSession):
    """Remove, on leaving the outermost scope, the stage folders written inside it.

    Only folders that :func:`materialize` wrote during this scope are removed;
    DataFrames reading them must not be used after the scope ends.
    """
    _SCOPES.append([])
    try:
        yield
    finally:
        written = _SCOPES.pop()
        if _SCOPES:
            _SCOPES[-1].extend(written)
        else:
            _remove(spark, written)


def _remove(spark: SparkSession, written: list[str]) -> None:
    """Remove folders that :func:`materialize` wrote."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in written:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(conf).delete(hpath, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``: later steps read the written
    files, so a lost executor costs a re-read, not a recomputation, and a job may
    then overwrite the folders its input came from. Inside a
    :func:`stage_scope` the folder is removed when the scope ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cohortpath-stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if _SCOPES:
        _SCOPES[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(spark: SparkSession, build: Callable[[], DataFrame],
                       name: str = "result") -> DataFrame:
    """Write what ``build`` returns, as :func:`materialize` does, and drop its stage folders.

    Whatever ``build`` itself materialized is removed once its result is written, so
    a job of many stages leaves only that result on disk.
    """
    _SCOPES.append([])
    try:
        result = materialize(build(), name)
        kept = _SCOPES[-1].pop()
    finally:
        _remove(spark, _SCOPES.pop())
    if _SCOPES:
        _SCOPES[-1].append(kept)
    return result
