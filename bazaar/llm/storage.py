"""Intermediate tables in the shared folder of the cluster."""

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.sinks import run_folder


class Workspace:
    """Tables of one run, written below ``spark.checkpoint.dir`` and read back.

    A stored table cuts the lineage: losing an executor later repeats only what came
    after it. The folder stays, as lazily evaluated results read from it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.folder = run_folder(spark, label)
        self.tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
