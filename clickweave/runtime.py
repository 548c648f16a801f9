"""Where jobs put tables: those that stay, and those that only serve the job."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

TABLES_FOLDER = "spark.clickweave.tables"
_made: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Jobs that cut lineage or stage tables write only below it, so it must be
    a folder every executor can reach (HDFS, object store, shared mount).
    When nothing is set and the session runs in local mode, a fresh folder
    on this machine is taken and registered; on a cluster an unset folder is
    an error, because a machine-local folder would not survive executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a shared folder before running this job"
            )
        d = tempfile.mkdtemp(prefix="clickweave-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Where the table ``name`` that a job writes stays: a rerun replaces it, the end of the program does not remove it.

    The folder is the one named by ``spark.clickweave.tables``, or ``clickweave``
    in Spark's warehouse; both must be shared by all executors.
    """
    root = spark.conf.get(TABLES_FOLDER, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/clickweave"
    return f"{root.rstrip('/')}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of ``name``.

    What is written there is removed when the program ends normally.
    """
    if not _made:
        atexit.register(_remove_made)
    path = f"{checkpoint_root(spark)}/clickweave-{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later reads survive lost executors and see the same rows each time, so
    row numbers given before this point stay valid.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove_made() -> None:
    sc = SparkContext._active_spark_context
    if sc is None or sc._jsc is None:
        return
    for path in _made:
        target = sc._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True)
