"""Shared scratch storage for intermediate results, so that they survive executor loss.

Each application creates one uniquely named folder under ``spark.checkpoint.dir`` and deletes it on
process exit. Nothing outside that folder is ever deleted.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from callsift.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a new folder, deleted when the enclosing :func:`scratch_scope` or process exits."""
    return Folder(spark, _scope.get() or _get_application_folder(spark)).fresh(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not exhaust storage."""
    with ScratchSteps(spark, keep=0).step():
        yield


class ScratchSteps:
    """Scratch storage for a sequence of steps, each materializing all inputs of the next.

    Only the last ``keep`` steps are retained, so storage does not grow with the number of steps.
    """

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._spark = spark
        self._keep = keep
        self._removers: list[Callable[[], None]] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run one step. On failure, delete its scratch data and retain that of earlier steps."""
        step_folder = scratch_folder(self._spark, "scope")
        cleanup = _make_cleanup_callback(step_folder)
        token = _scope.set(step_folder.path)
        try:
            yield
        except BaseException:
            cleanup()
            raise
        finally:
            _scope.reset(token)
        self._removers.append(cleanup)
        if len(self._removers) > self._keep:
            self._removers.pop(0)()


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This truncates the lineage and lets later steps benefit from column pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label).path
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _application_folders:
            app_folder = Folder(spark, root).fresh("callsift").create()
            atexit.register(_make_cleanup_callback(app_folder))
            _application_folders[key] = app_folder.path
        return _application_folders[key]


def _make_cleanup_callback(folder: Folder) -> Callable[[], None]:
    """Return a callback that deletes a scratch folder, even after the session has stopped."""
    fs, path = folder.hadoop()

    def cleanup() -> None:
        # The JVM may already have shut down at exit, which should not fail a completed job.
        with suppress(Py4JError, OSError):
            fs.delete(path, True)

    return cleanup
