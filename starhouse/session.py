"""Session settings and the shared work folder.

Jobs that write tables (warehouse loads, streaming checkpoints, landing
folders, lineage cuts) put them under the folder the cluster names in
``spark.checkpoint.dir``. It must be on storage every executor can reach;
only a local-mode session with no setting falls back to a fresh temporary
folder, which is what tests and one-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; all are public Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "starhouse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written work tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). When neither is set, a local-mode session gets a
    fresh temporary folder; any other session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "for checkpoints and work tables"
        )
    root = tempfile.mkdtemp(prefix="starhouse-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and the path as that file system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


@contextmanager
def written_copy(rows: DataFrame, name: str = "lines") -> Iterator[DataFrame]:
    """``rows`` written to a new work folder and read from there, until the block ends.

    For rows that several steps read. Unlike cached rows they take no executor
    memory, a step reads only the columns it needs, and large partitions are
    read in pieces. The folder is removed at the end.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, name)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hpath = _hadoop(spark, path)
        fs.delete(hpath, True)


def stored_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every data file under ``paths``; no content is read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths)).drop("content")
