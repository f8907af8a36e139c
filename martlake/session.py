"""Session settings and the shared work folder.

Jobs that must cut lineage, keep checkpoints or stage sink output put it under
the folder the cluster names in ``spark.checkpoint.dir``.  Only when no such
folder is configured (a local run or a test) does :func:`work_root` create one
and set it on the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
               max_file_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    before adaptive execution coalesces small ones and splits skewed ones; scans
    read up to ``max_file_partition_bytes`` per task.  For 100 TB this gives
    ~400,000 initial shuffle partitions, within what AQE coalesces well.
    """
    partitions = max(8, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(max_file_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "martlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created only when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path not used before for one run of one job, under the shared work root; Spark's writers create it."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    This cuts the lineage: later steps read the files, also after an executor
    is lost, and Spark plans them with the table's measured size.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors need the package there.  It is zipped on
    the driver and served to the executors with ``addPyFile``, so no folder has
    to be shared for it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    dest = os.path.join(tempfile.mkdtemp(prefix="martlake-py-"), "martlake.zip")
    with zipfile.ZipFile(dest, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, parent))
    sc.addPyFile(dest)
    _SHIPPED.add(sc.applicationId)
