"""Where intermediate tables live.

Iterative jobs cut their lineage by writing each intermediate table as
Parquet and reading it back. The files go under the folder the cluster names
in ``spark.checkpoint.dir`` (or the one set with ``setCheckpointDir``), which
every executor can reach, so a lost executor never takes an intermediate
result with it. Reading the files back also gives Catalyst true size figures
instead of estimates compounded over many joins.

A :class:`Scratch` folder belongs to one run. It deletes only paths it
created itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The session's ``spark.checkpoint.dir`` (or ``setCheckpointDir``) is used
    when set. When it is unset and Spark runs on a single machine (a
    ``local`` master, where every executor thread sees the same disk), a new
    temporary folder is set as the checkpoint folder; on a cluster an unset
    folder is an error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nnfactor-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (any scheme)."""
    hpath, fs = _filesystem(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_text_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under another name first, so that ``path`` is never seen in part."""
    part = f"{path}.{uuid.uuid4().hex[:8]}.part"
    write_text(spark, part, text)
    hpart, fs = _filesystem(spark, part)
    if not fs.rename(hpart, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)):
        raise OSError(f"cannot move {part} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _filesystem(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    hpath, fs = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]


class Scratch:
    """A run-specific folder under the checkpoint root."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else checkpoint_root(spark)
        self.root = f"{base}/nnfactor-{label}-{uuid.uuid4().hex[:12]}"
        self._made: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under this folder and return the re-read table."""
        p = self.path(name)
        df.write.mode("overwrite").parquet(p)
        self._made.append(p)
        return self.spark.read.parquet(p)

    def remove(self, path: str) -> None:
        """Delete a table this folder wrote earlier in the run; others are left alone."""
        if path not in self._made:
            return
        hpath, fs = _filesystem(self.spark, path)
        fs.delete(hpath, True)
        self._made.remove(path)

    def close(self) -> None:
        """Delete the whole run folder, which this object created."""
        if self._made or path_exists(self.spark, self.root):
            hpath, fs = _filesystem(self.spark, self.root)
            fs.delete(hpath, True)
        self._made.clear()
