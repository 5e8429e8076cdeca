"""Spark session settings the jobs are designed for.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns a join into a broadcast once the real size of a side is
known, and splits the partitions of a hot key (one chronic defect may hold a
tenth of all readings) in sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    # A report of one month or day joins the whole step and image tables with a
    # selective set of visits: let Spark build a bloom filter from the visits and
    # apply it at the fact scans before they shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1MB",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "thermograde", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir``
    (a shared folder) through ``conf`` or the cluster's defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir_or_none(spark: SparkSession) -> str | None:
    """The configured shared checkpoint folder, or None when the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path or None


def shared_work_dir(spark: SparkSession) -> str:
    """A folder every executor can reach, for tables a job writes for itself.

    The shared checkpoint folder when the session names one. A local session
    without one uses its warehouse folder; on a cluster that folder may be
    local to each machine, so the setting is required there.
    """
    path = checkpoint_dir_or_none(spark)
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return spark.conf.get("spark.sql.warehouse.dir")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    import uuid

    base = shared_work_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(name)


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to the shared work folder and read them from there.

    Whatever is derived from the result sees one fixed set of rows, and a
    lost executor costs only its own tasks, not the steps before.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
