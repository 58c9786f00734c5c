"""Scans of the raw tables (bronze), by name, with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bazaar.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a raw table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full scan of a raw table, read with its declared schema (never inferred).

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return scan_source(spark, folder, "raw_orders")


def raw_payments(spark: SparkSession, folder: str) -> DataFrame:
    return scan_source(spark, folder, "raw_payments")


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return scan_source(spark, folder, "raw_customers")


def order_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_source(spark, folder, "order_csv_lines")


def load_csv(spark: SparkSession, files: str, schema: StructType, target: str) -> DataFrame:
    """Load CSV files with a header into a Parquet table as received; return the table.

    An empty field is NULL, while a quoted empty string stays ''. A line that doesn't fit the schema (a
    value of another type, or too few or many fields) keeps the values that fit, and stands whole
    in column ``rejected_line``, which is NULL for all others.
    """
    rows = (spark.read.schema(StructType(list(schema.fields)).add("rejected_line", "string"))
            .option("columnNameOfCorruptRecord", "rejected_line")
            .option("header", True)
            .option("escape", '"')
            .option("nullValue", "\ufdd0")  # no text holds this code point, so '' is never taken for NULL
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(files))
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that a job keeps, with a declared schema; empty while nothing was stored.

    A folder without data files is what an empty batch leaves behind, so the schema is never inferred.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
