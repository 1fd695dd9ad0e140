"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there rather than cached, so they outlive any executor.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallypress.storage import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Keep row groups small: writers and readers buffer a whole row group on the heap, and a read batch never spans two.
_LARGE_ROW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2 << 20)}

# Cleanup stack that deletes the temporary folders of the innermost active step, if any.
_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be configured, except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallypress-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder under ``parent``. Only that folder is deleted when its step or the application ends."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if cleanup := _step_cleanup.get():
        cleanup.callback(fs.cancelDeleteOnExit, hadoop_path)
        cleanup.callback(fs.delete, hadoop_path, True)
    return folder


@contextmanager
def _cleanup_scope(cleanup: ExitStack) -> Iterator[None]:
    token = _step_cleanup.set(cleanup)
    try:
        yield
    finally:
        _step_cleanup.reset(token)


@contextmanager
def step_scratch() -> Iterator[None]:
    """Scope temporary folders to a step, such as a micro-batch, and delete them on exit."""
    with ExitStack() as cleanup, _cleanup_scope(cleanup):
        yield


def _written(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), bulky: bool = False
) -> DataFrame:
    if partition_by:
        df = df.sortWithinPartitions(*partition_by)
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS if bulky else {}).partitionBy(
        list(partition_by)
    ).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialise(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = (), bulky: bool = False
) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back. It is valid until its folder is cleaned up.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    Set ``bulky`` for kilobyte-sized rows to use stronger compression and smaller row groups that need less memory.
    """
    spark = df.sparkSession
    return _written(
        df,
        create_temporary_folder(spark, get_shared_folder(spark), prefix),
        partition_by,
        bulky,
    )


def materialise_step(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """:func:`materialise` the result of ``compute``, then delete any intermediate scratch data it created."""
    folder = create_temporary_folder(spark, get_shared_folder(spark), prefix)
    with step_scratch():
        return _written(compute(), folder)


class IterationState:
    """Materialised state of an iterative computation. Each iteration's result replaces the previous one."""

    def __init__(self, prefix: str):
        self._purpose, self._cleanup = prefix, ExitStack()
        if step_cleanup := _step_cleanup.get():
            step_cleanup.callback(lambda: self._cleanup.close())

    def store(self, df: DataFrame) -> DataFrame:
        """:func:`materialise` ``df``. It may depend on the previous iteration's result, which is then deleted."""
        previous_cleanup, self._cleanup = self._cleanup, ExitStack()
        with previous_cleanup, _cleanup_scope(self._cleanup):
            return materialise(df, self._purpose)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use this when partitioning and row order must be preserved."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
