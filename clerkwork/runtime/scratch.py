"""Scratch space in the cluster's shared checkpoint folder, where results survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from clerkwork.runtime.folders import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def warehouse_folder(spark: SparkSession) -> str:
    """Return the session's warehouse folder. Raise if it is on local disk and Spark is not in local mode."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark._jsc.sc().isLocal():
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir


# Resolves the shared folder when no checkpoint folder is configured. Applications may override this hook.
default_folder: Callable[[SparkSession], str] = warehouse_folder


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or default_folder(spark)


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(
        spark, parent or _get_scratch_root(spark), f"clerkwork-{label}"
    )
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running applications."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, by default in the same session.

    This truncates the lineage, prevents side effects from rerunning and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    return _store(df, spark, create_scratch_folder(spark, "step"))


def keep_only_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch data."""

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_folder = create_scratch_folder(df.sparkSession, "result")
        with scratch_scope():
            return _store(steps(df, *args, **kwargs), df.sparkSession, result_folder)

    return wrapper


def _store(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
