"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import atexit
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import ManagedFolder
from tallyhouse.sources.sinks import create

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, ManagedFolder] = {}
_frame_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Allocate a unique folder that lasts until it is discarded, its `scratch_scope` exits or the application ends."""
    if scope := _scope.get():
        return ManagedFolder(spark, scope.path, label)
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = ManagedFolder(
                spark, get_checkpoint_dir(spark), "tallyhouse"
            )
        parent = _application_folders[app_id].path
    return ManagedFolder(spark, parent, label)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a temporary output path for a job whose caller specifies no target."""
    return create_scratch_folder(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in the block on exit. They must not be read afterwards."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def _store(frame: DataFrame, folder: ManagedFolder) -> DataFrame:
    stored_df = create(frame, folder.path)
    _frame_folders[stored_df] = folder
    return stored_df


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back to truncate its lineage and give the planner accurate size statistics."""
    return _store(frame, create_scratch_folder(frame.sparkSession, "frame"))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step()`, then delete the intermediate scratch tables that it created."""
    folder = create_scratch_folder(spark, "frame")
    with scratch_scope(spark):
        return _store(step(), folder)


def release(*frames: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for frame in frames:
        if folder := _frame_folders.pop(frame, None):
            folder.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@atexit.register
def release_scratch() -> None:
    """Delete this process's scratch folders. DataFrames backed by them become unusable."""
    with _lock:
        while _application_folders:
            _, folder = _application_folders.popitem()
            with suppress(Py4JError, ConnectionError):
                folder.discard()
