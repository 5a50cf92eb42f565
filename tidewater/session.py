"""Session construction and shared-storage workspaces.

Jobs write their intermediate and result tables under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage
(HDFS, an object store or a shared mount) so that any executor can read
what another wrote and a lost executor costs only a task retry.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Settings a job on this library expects; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh temporary folder
    is taken and registered as the checkpoint directory.  On a cluster an
    unset directory is an error: a machine-local folder would not survive
    the loss of the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class RunStorage:
    """The folders and temporary views that a run made for itself."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []
        self.views: list[str] = []
        self.kept: list[str] = []

    def keep(self, path: str) -> str:
        """Leave ``path``, a folder of this run or one inside it, when the run closes."""
        self.kept.append(path.rstrip("/"))
        return path

    def close(self) -> None:
        """Delete what the run made, except what it keeps."""
        for name in self.views:
            self.spark.catalog.dropTempView(name)
        for folder in self.folders:
            self._remove(folder)
        self.folders, self.views = [], []

    def _remove(self, folder: str) -> None:
        if folder in self.kept:
            return
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if any(kept.startswith(f"{folder}/") for kept in self.kept):
            for inside in files.listStatus(path):
                self._remove(f"{folder}/{inside.getPath().getName()}")
        else:
            files.delete(path, True)


_OPEN_RUN: ContextVar[RunStorage | None] = ContextVar("open_run", default=None)


@contextmanager
def run_storage(spark: SparkSession) -> Iterator[RunStorage]:
    """Collect every workspace and temporary table made inside the ``with``
    block and delete them at its end, also after an error.

    Tables returned from the block must be stored in a folder given to
    :meth:`RunStorage.keep`, or outside the run's own folders.  Runs nest: an
    inner run's kept folders belong to the outer one.
    """
    outer, run = _OPEN_RUN.get(), RunStorage(spark)
    token = _OPEN_RUN.set(run)
    try:
        yield run
        if outer:
            outer.folders += run.kept
    except BaseException:
        run.kept = []
        raise
    finally:
        _OPEN_RUN.reset(token)
        run.close()


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root, deleted with the open run if there is one."""
    folder = f"{checkpoint_root(spark)}/tidewater/{label}-{uuid.uuid4().hex}"
    if run := _OPEN_RUN.get():
        run.folders.append(folder)
    return folder


def temporary_view(df, name: str) -> None:
    """Register ``df`` as a temporary view, dropped with the open run if there is one."""
    df.createOrReplaceTempView(name)
    if run := _OPEN_RUN.get():
        run.views.append(name)


def materialize_table(df, label: str):
    """Write ``df`` once as a Parquet table under a new workspace folder and
    return the stored table.

    Cuts the lineage like ``checkpoint()``, but computes the plan a single
    time and keeps the columnar layout; the folder lives on the shared
    checkpoint storage, so a lost executor does not lose it.
    """
    spark = df.sparkSession
    path = workspace(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
