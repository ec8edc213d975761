"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from watchledger.files import TemporaryFolder
from watchledger.session import configured

T = TypeVar("T")

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    Only local mode may leave it unset, falling back to a temporary directory removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="watchledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, deleted when the enclosing scratch scope (if any) exits."""
    scope = _current_scope.get()
    return (
        f"{scope.path}/{uuid.uuid4().hex}"
        if scope
        else make_unique_path(spark, "scratch")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit."""
    scope = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _current_scope.set(scope)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope.remove()


def materialize(rows: DataFrame, *apart: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Uses Parquet rather than an RDD checkpoint, so that later reads can prune columns and Spark
    bases broadcast decisions on actual file sizes. The output is partitioned by the ``apart``
    columns, so that filters on them benefit from partition pruning.
    """
    return _written(rows, make_scratch_path(rows.sparkSession), *apart)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its temporary files.

    Intermediate results are deleted at the end. Each step's shuffle files are deleted as soon as
    that step is written, instead of at the next JVM garbage collection.
    """
    path = make_scratch_path(spark)
    with scratch_scope(spark), configured(spark, _SHUFFLE_CLEANUP_CONF):
        return _written(compute(), path)


def _written(rows: DataFrame, path: str, *apart: str) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(apart) or None, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``rows``. The Observation is readable once they are written."""
    observation = Observation()
    columns = (expr(sql).alias(name) for name, sql in aggregates.items())
    return rows.observe(observation, *columns), observation


def compute_metrics(rows: DataFrame, /, **aggregates: str) -> dict:
    """Compute global aggregates without the extra shuffle and job of an aggregation query."""
    rows, observation = observe_metrics(rows, **aggregates)
    rows.write.save(format="noop", mode="append")
    return observation.get


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )
