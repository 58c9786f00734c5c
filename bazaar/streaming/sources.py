"""Streaming reads of raw tables landed as Parquet files in a folder."""

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import RAW_SCHEMAS


def read_raw_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = None) -> DataFrame:
    """Stream of a raw table's files in ``folder``, oldest first.

    The table is stored as files ``<name>*.parquet`` or as folders of that name with part files.

    The declared schema is used (streaming file sources never infer). No
    watermark is set, so late rows are never dropped.
    """
    reader = (spark.readStream.schema(RAW_SCHEMAS[name])
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
