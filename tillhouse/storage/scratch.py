"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """This library's corner of the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage like ``checkpoint()``, and Parquet adds column pruning, filter pushdown and accurate size
    statistics for the planner. The table is deleted when it is released, when the enclosing :func:`scratch_scope`
    exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    rows.write.parquet(f"{folder.location}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.location}/rows")
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


def materialize_and_release(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize an iteration's ``rows``, then release the ``previous_df`` they were computed from."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def materialize_with_cleanup(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute(*args))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a step's shuffle files once its result is written, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
