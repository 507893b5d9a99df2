"""Session-level helpers: the shared work folder, fresh run folders and file-system checks.

Everything that must survive the loss of an executor (round states, staged tables, job
outputs made for a caller) lives under the folder the cluster names in
``spark.checkpoint.dir``.  On a local session where the setting is missing, a private
folder is created once so that tests and single-machine runs work the same way.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up on local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; iterative jobs need a shared folder that "
                "every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tessera-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tessera/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` written to a fresh folder and read back, with that folder.

    Like a reliable checkpoint it cuts the lineage and outlives executors.  Parquet is smaller and
    quicker than the serialised rows of a checkpoint, and each reader takes only the columns it needs.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, as Spark reports the paths of files."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made and no longer reads."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; used to record that a step finished."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
