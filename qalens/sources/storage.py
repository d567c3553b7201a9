"""Where jobs keep the tables they write.

Stored outputs and streaming checkpoints live in the shared folder the
cluster names in ``spark.checkpoint.dir`` (every executor must see it), never
in a machine-local temporary folder. Callers may pass their own location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for stored outputs and checkpoints.

    ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context) wins. Without one, a local session uses a folder under the SQL
    warehouse; on a cluster, where that may be local to each machine, it is an error. The choice is also set as the
    context's checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs.

    With ``run`` the folder is stable, so a restarted job finds what it wrote
    before; without it every call gets a new folder.
    """
    run = run or uuid.uuid4().hex
    return f"{shared_dir(spark)}/qalens/{job}/{run}"


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """The data files under ``paths``: ``path``, ``length`` and ``modificationTime``. No file is opened."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths)).select(
        "path", "length", "modificationTime")


def feed_version(spark: SparkSession, *paths: str) -> str:
    """A name for what the files under ``paths`` hold now.

    It changes when a file is added, removed or rewritten. As the ``run`` of
    ``job_dir`` it lets a stopped job find its own work, while new data never
    meets results of old data. Only the file listing is read.
    """
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = data_files(spark, *paths).agg(F.count(F.lit(1)), F.sum(mark)).first()
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{sorted(paths)} {n} {total}").hex


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def growing_job_dir(spark: SparkSession, job: str, *paths: str) -> str:
    """A folder for a job that takes in only what is new under ``paths``.

    It stays the same while files are only added, so the job goes on from what it
    has. Once a file that it may have read is changed or gone, a new folder starts
    the job anew. The files seen are listed beside the folders.
    """
    base = job_dir(spark, job, uuid.uuid5(uuid.NAMESPACE_URL, " ".join(sorted(paths))).hex)
    listings = f"{base}/listings"
    present = data_files(spark, *paths)
    facts, state = present.columns, 0
    if folder_exists(spark, listings):
        seen = spark.read.parquet(listings)
        state = seen.agg(F.max("state")).first()[0] or 0
        seen = seen.where(F.col("state") == state).select(*facts)
        if not seen.join(present, facts, "left_anti").isEmpty():
            state += 1
        else:
            present = present.join(seen, facts, "left_anti")
    present.withColumn("state", F.lit(state)).coalesce(1).write.mode("append").parquet(listings)
    return f"{base}/state-{state}"
