"""Room for intermediate results under ``spark.checkpoint.dir``, which all executors share."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from starsmith.storage.files import Folder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class ScratchFolder(Folder):
    """A new temporary folder, deleted when the enclosing scope or the application exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, new_shared_location(spark, purpose))
        self.create()
        jvm_path = self._hadoop_path(self.path)
        if scope := _current_scope.get():
            scope.callback(self._files.delete, jvm_path, True)
        else:
            self._files.deleteOnExit(jvm_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs.

    Any result needed afterwards must be written to a table before the block exits.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def new_shared_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, which is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file:{tempfile.gettempdir()}"
    return f"{root}/starsmith-{purpose}-{uuid.uuid4().hex}"
