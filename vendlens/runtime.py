"""Session-level helpers: reliable checkpoints and the output folder of jobs that write tables."""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh folder of its own;
    on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vendlens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and start a fresh lineage from it.

    Used where a plan is read several times or grows with iterations; a lost
    executor then costs a re-read of the checkpoint, never a recomputation of
    the whole history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _executors_write_here(spark: SparkSession, root: str) -> bool:
    """Whether the session reads under ``root`` what all its executors write there, tried with one row per core."""
    path = f"{root}/vendlens/trial-{uuid.uuid4().hex}"
    rows = spark.sparkContext.defaultParallelism
    spark.range(0, rows, 1, rows).write.parquet(path)
    found = spark.read.schema("id bigint").parquet(path).count()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    return found == rows


_shared_roots: set[tuple[str, str]] = set()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: the session's warehouse folder.

    On a cluster it must be on shared storage, or rows would be lost.  The path of
    a mounted folder doesn't tell, so it is tried once per application.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc = spark.sparkContext
    one_machine = sc.master == "local" or sc.master.startswith("local[")
    if root.startswith("file:") and not one_machine and (sc.applicationId, root) not in _shared_roots:
        if not _executors_write_here(spark, root):
            raise RuntimeError("set spark.sql.warehouse.dir to a folder on shared storage")
        _shared_roots.add((sc.applicationId, root))
    return root


def workspace(spark: SparkSession, source_dir: str, job: str) -> str:
    """Stable output folder of ``job`` for one source folder.

    The folder name carries a digest of the source path, so state such as a
    merge log is never shared between different inputs, and a rerun over the
    same input finds its own earlier state.
    """
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", source_dir.rstrip("/").rsplit("/", 1)[-1]) or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/vendlens/{tail}-{digest}/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _snapshots(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete snapshots under ``path``, oldest first."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if n.startswith("snapshot-") and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def write_snapshot(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` as the newest complete version of a table, partitioned by ``by``.

    Readers go on with the version before until Spark has committed this one;
    earlier versions stay until their owner removes them.
    """
    df.write.partitionBy(by).parquet(f"{path}/snapshot-{time.time_ns():020d}")


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of a table; with the schema given, it may be without rows."""
    return spark.read.schema(schema).parquet(f"{path}/{_snapshots(spark, path)[-1]}")
