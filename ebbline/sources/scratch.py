"""Intermediate results, written to shared scratch storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.paths import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

_table_scope: ContextVar[ExitStack] = ContextVar(
    "the innermost scope that removes tables"
)
_broadcast_scope: ContextVar[ExitStack] = ContextVar(
    "the innermost scope that releases broadcasts"
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="ebbline-")
        HadoopPath(spark, scratch_dir).discard_at_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch directory."""
    resolved_dir = (
        str(output_dir)
        if output_dir
        else f"{get_scratch_dir(spark)}/output-{uuid4().hex}"
    )
    log.info("Output goes to %s", resolved_dir)
    return resolved_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow or small DataFrame, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    saved = df.checkpoint()
    _register_cleanup(
        HadoopPath(
            df.sparkSession,
            saved._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
        )
    )
    return saved


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as Parquet, so that later scans get column pruning and size statistics."""
    path, materialised_df = _write_scratch_table(df)
    _register_cleanup(path)
    return materialised_df


def materialise_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``compute``, then clean up its intermediate scratch data."""
    with scratch_scope():
        path, materialised_df = _write_scratch_table(compute())
    _register_cleanup(path)
    return materialised_df


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Outside a cleanup scope, Spark frees it once it is unreferenced."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if scope := _broadcast_scope.get(None):
        scope.callback(broadcast_var.destroy)
    return broadcast_var


def broadcast_cleanup_scope() -> AbstractContextManager[None]:
    """Destroy the variables created by ``broadcast`` within the block on exit."""
    return _cleanup_scope(_broadcast_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's checkpoints, tables and broadcasts on exit. Unscoped data is kept until shutdown."""
    with _cleanup_scope(_table_scope), broadcast_cleanup_scope():
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a block that scans it repeatedly. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def _cleanup_scope(scope_var: ContextVar[ExitStack]) -> Iterator[None]:
    with ExitStack() as scope:
        scope.callback(scope_var.reset, scope_var.set(scope))
        yield


def _write_scratch_table(df: DataFrame) -> tuple[HadoopPath, DataFrame]:
    spark = df.sparkSession
    path = HadoopPath(spark, f"{get_scratch_dir(spark)}/scratch-{uuid4().hex}")
    df.write.parquet(path.location)
    return path, spark.read.schema(df.schema).parquet(path.location)


def _register_cleanup(path: HadoopPath) -> None:
    path.discard_at_exit()
    if scope := _table_scope.get(None):
        scope.callback(path.discard)
