"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Repetitive values can compress 100x, so only uncompressed files reflect the in-memory size.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="orderloom-")).as_uri())
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder scoped to the enclosing `scratch_scope`, or else to the session."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path that does not exist yet, inside a new scratch folder."""
    return f"{create_scratch_folder(spark).path}/{name}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database located in a new scratch folder and return its name."""
    name = f"orderloom_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "warehouse").replace("'", r"\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they don't build up over runs."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for reuse by multiple plan branches.

    This also lets Spark plan downstream joins using the actual data size.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the uncompressed data size in bytes."""
    folder = create_scratch_folder(rows.sparkSession)
    return (
        _materialize_to_parquet(rows, f"{folder.path}/rows", **_UNCOMPRESSED_OPTIONS),
        folder.size(),
    )


def _materialize_to_parquet(
    rows: DataFrame, new_path: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(new_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_path)
