"""Intermediate data stored in the cluster's shared checkpoint directory.

Data written there survives executor loss. Each scratch directory has a unique name and is deleted
when the application exits, or earlier when the `scratch_scope` it was created in exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scorewire.settings import PARQUET_DEFAULTS, use_session_defaults
from scorewire.storage.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_ROOT_KEY = "spark.scorewire.localScratchRoot"

# A table's shuffle files are not needed once it is written. Without this, Spark keeps them until
# the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root := checkpoint_dir or spark.conf.get(_LOCAL_ROOT_KEY, None):
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = Location(spark, "file:" + tempfile.mkdtemp(prefix="scorewire-"))
    temp_dir.remove_at_exit()
    spark.conf.set(_LOCAL_ROOT_KEY, temp_dir.path)
    return temp_dir.path


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty scratch directory under the shared root."""
    folder = Location(spark, get_shared_root(spark)) / f"scorewire-{uuid.uuid4().hex}"
    folder.make_folder()
    folder.remove_at_exit()
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block, so long-running jobs do not leak them."""
    folders: list[Location] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def write_scratch(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet that is read only a few times. Dictionary encoding would double the cost."""
    with use_session_defaults(
        rows.sparkSession, PARQUET_DEFAULTS | _SHUFFLE_CLEANUP_SETTINGS
    ):
        writer = rows.write.option("parquet.enable.dictionary", False)
        writer.parquet(folder.path, partitionBy=list(partition_by) or None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, computing once and truncating lineage."""
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute_fn`, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark) / "rows"
    with scratch_scope():
        rows = compute_fn()
        write_scratch(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder.path)
