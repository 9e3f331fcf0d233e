"""Manage scratch folders and staged tables in the cluster's shared checkpoint directory.

A staged table truncates lineage, survives executor loss and is cheap to re-read.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.files import Folder, write_files

# Tracks the scratch folders created in the current scope. The default scope is process-wide.
_process_scratch_folders: list[Folder] = []
_scope: ContextVar[list[Folder]] = ContextVar(
    "scratch_scope", default=_process_scratch_folders
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path shared by all executors and deleted when its scope exits."""
    folder = Folder(
        spark, f"{_get_scratch_root(spark)}/marketflow-{label}-{uuid.uuid4().hex}"
    )
    _scope.get().append(folder)
    return folder.path


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialise ``df`` as Parquet in a scratch folder and read it back."""
    spark = df.sparkSession
    path = create_scratch_folder(spark, "stage")
    write_files(df, path)
    return spark.read.schema(df.schema).parquet(path)


def get_staged_bytes(staged_df: DataFrame) -> int:
    """Return the total size in bytes of the folders backing a staged table."""
    folders = {file.rpartition("/")[0] for file in staged_df.inputFiles()}
    return sum(
        Folder(staged_df.sparkSession, unquote(folder)).size() for folder in folders
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Write out results before exiting."""
    created_folders: list[Folder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


@atexit.register
def _cleanup_process_scratch() -> None:
    with suppress(Py4JError, OSError):
        for folder in _process_scratch_folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketflow-"))
    return sc.getCheckpointDir()
