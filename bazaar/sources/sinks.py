"""Views, tables and the shared work folder that jobs write to.

Jobs never write to machine-local temporary folders: every output lands under
the shared folder the cluster names in ``spark.checkpoint.dir``, in a fresh
sub-folder per run, so executors on any host read the same files and a lost
executor can always re-read what an earlier stage wrote.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of one job under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame under a name for SQL users and later steps."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Store a table as Parquet (zstd, which takes least room for ids), replacing the previous version whole, and read it back.

    Overwriting a plain Parquet folder is not atomic: a reader during the write
    can see a partial table. Readers that need isolation should read a
    versioned folder.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        return df.sparkSession.read.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # a known schema saves a job that infers it
