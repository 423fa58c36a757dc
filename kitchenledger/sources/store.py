"""Restart-safe table storage on a shared file system.

Two layouts, both written only through Spark's own Parquet writer and both
safe to rerun after a stop at any point:

* **Replaced tables** (``replace`` / ``read``): every write goes to a fresh
  version folder ``<root>/<table>/v-<time>-<id>``.  A version counts once
  Spark's committer has written its ``_SUCCESS`` marker, and readers take the
  newest committed version.  A job that dies half way leaves an uncommitted
  folder that readers never see, so a rerun replaces the table and never
  doubles it.  Nothing is deleted.
* **Batch tables** (``append_batch`` / ``read_batches``): one folder per named
  batch, ``<root>/<table>/batch=<name>/<attempt>``.  A batch with a committed
  attempt is skipped when appended again, which is what makes a
  replay after a restart a no-op.

The root folder comes from the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for recoverable state.  Only a local session without
that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kitchenledger import __version__

_SUCCESS = "_SUCCESS"
_PACKAGE_DIR = "kitchenledger"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir``.  When it is unset on a local master a
    temporary folder is created and registered as the checkpoint folder; on a
    cluster an unset value is an error, because executors cannot share a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="kitchenledger-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_store(spark: SparkSession, job: str, data_dir: str, root: str | None = None) -> "TableStore":
    """A store private to one job over one input folder.

    The folder name carries a digest of ``data_dir`` so that running a job on
    different inputs never mixes their tables or streaming checkpoints, and the
    package version, so a new release never resumes a checkpoint whose state
    layout it does not know.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = root or f"{shared_root(spark)}/{_PACKAGE_DIR}/v{__version__}"
    return TableStore(spark, f"{base.rstrip('/')}/{job}/{digest}")


class TableStore:
    """Versioned and batch-appended Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so HDFS, S3 and local all work)
    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def _children(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath) if status.isDirectory())

    def _committed(self, path: str) -> bool:
        return self._exists(f"{path}/{_SUCCESS}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- replaced tables
    def replace(self, name: str, df: DataFrame, *partitions: str) -> str:
        """Write ``df`` as the new version of table ``name``, with a folder per value of ``partitions``; return where it lies."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{version}"
        df.write.mode("errorifexists").partitionBy(*partitions).parquet(target)
        return target

    def current(self, name: str) -> str | None:
        """Folder of the newest committed version of ``name``, if any."""
        for version in reversed(self._children(self.path(name))):
            if version.startswith("v-") and self._committed(f"{self.path(name)}/{version}"):
                return f"{self.path(name)}/{version}"
        return None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        location = self.current(name)
        if location is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)

    # -- batch tables
    def committed_batches(self, name: str, batch: str = "*") -> dict[str, str]:
        """Folder of each committed batch of ``name``, by batch, from one listing."""
        fs, pattern = self._fs(f"{self.path(name)}/batch={batch}/*/{_SUCCESS}")
        folders = sorted(str(marker.getPath().getParent().toString()) for marker in fs.globStatus(pattern) or [])
        # the first attempt that was committed counts
        return {folder.rsplit("/batch=", 1)[1].split("/")[0]: folder for folder in reversed(folders)}

    def append_batch(self, name: str, batch: str, df: DataFrame) -> bool:
        """Append ``df`` as batch ``batch`` unless that batch is already stored.

        Returns True when the batch was written, False when it was skipped.
        """
        if self.committed_batches(name, batch):
            return False
        attempt = f"a-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/batch={batch}/{attempt}")
        return True

    def read_batches(self, name: str, schema: StructType, batches: set[str] | None = None) -> DataFrame:
        """The committed batches of ``name``, or those of them named in ``batches``, read as one table (empty if none)."""
        stored = self.committed_batches(name)
        folders = [folder for batch, folder in sorted(stored.items()) if batches is None or batch in batches]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
