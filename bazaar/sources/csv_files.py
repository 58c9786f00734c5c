"""Loading of landed CSV files into typed tables, exactly as received.

``load_new_files`` reads the files of a folder that no earlier load has read. Each line becomes a typed
row, or is set aside whole with a reason; no bad value turns into NULL. As exact copies of a row
are valid rows, a repeated load can't be told by its rows: a ledger lists the files instead.

Below the target, ``lines/load=<n>/kind=row`` and ``.../kind=rejected`` hold what load ``n`` found, and ``files``
is the ledger. A load counts once its ledger entry is written, which comes last. One that stops before
changes nothing, and the next load takes its number and replaces what it left.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructType

from bazaar.sources import versions
from bazaar.sources.tables import read_stored

LEDGER = StructType().add("path", "string").add("length", "long")
REJECTED = StructType().add("file_name", "string").add("line", "string").add("reason", "string")
#: An empty field is NULL but "" is an empty text. No text holds this code point, so none is taken for NULL.
NO_TEXT = "\ufdd0"


def _fits(text: Column, kind) -> Column:
    """Whether a field's text is a value of the column's type, without loss."""
    if isinstance(kind, StringType):
        return F.lit(True)
    fits = text.try_cast(kind).isNotNull()
    if isinstance(kind, IntegralType):
        return fits & text.rlike(r"^[+-]?\d+$")
    if isinstance(kind, DecimalType):
        return fits & text.rlike(rf"^[+-]?\d+(\.\d{{0,{kind.scale}}}0*)?$")
    return fits


def parse_csv_lines(lines: DataFrame, schema: StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of CSV lines (file_name, line), with ``reason`` set on those that can't be loaded.

    Fields may be double-quoted, with a quote inside doubled. Header and blank lines are skipped, and a byte-order
    mark and a carriage return at the end are removed. Reasons: field_count, missing_<column> for an absent
    required value, and bad_<column> for a value that isn't of the column's type.
    """
    header = ",".join(schema.names)
    clean = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), "\r$", "")
    fields = F.from_csv(clean, ", ".join(f"f{i} string" for i in range(len(schema))) + ", misfit string", {
        "columnNameOfCorruptRecord": "misfit", "escape": '"', "nullValue": NO_TEXT, "mode": "PERMISSIVE"})
    parsed = lines.select("file_name", "line", clean.alias("clean")).where((F.trim("clean") != "") & (F.replace("clean", F.lit('"'), F.lit("")) != header))
    parsed = parsed.select("file_name", "line", fields.alias("f"))
    text = {field.name: F.col(f"f.f{i}") for i, field in enumerate(schema)}
    reasons = [F.when(F.col("f.misfit").isNotNull(), "field_count"),
               *[F.when(F.coalesce(text[name], F.lit("")) == "", f"missing_{name}") for name in required],
               *[F.when(text[f.name].isNotNull() & ~_fits(text[f.name], f.dataType), f"bad_{f.name}") for f in schema]]
    return parsed.select("file_name", "line", F.coalesce(*reasons).alias("reason"),
                         *[text[f.name].try_cast(f.dataType).alias(f.name) for f in schema])


def load_new_files(spark: SparkSession, folder: str, schema: StructType, target: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Load the CSV files of a folder and those below it that aren't loaded yet; return the whole table.

    A landed file never changes: one that now has another length than when it was loaded stops the load.
    """
    known = versions.read(spark, f"{target}/files", LEDGER)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length")
    news = (found.join(known.select("path", F.col("length").alias("loaded")), "path", "left")
            .where("loaded is null or loaded != length").collect())
    changed = sorted(r.path for r in news if r.loaded is not None)
    if changed:
        raise ValueError(f"{len(changed)} loaded files have changed, such as {changed[0]}")
    if news:
        load = versions.last_number(spark, f"{target}/files") + 1
        lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text([r.path for r in news])
                 .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))
        rows = parse_csv_lines(lines, schema, required)
        kept = F.col("reason").isNull()
        (rows.withColumns({"kind": F.when(kept, "row").otherwise("rejected"), "line": F.when(~kept, F.col("line"))})
         .write.mode("overwrite").partitionBy("kind").parquet(f"{target}/lines/load={load}"))
        versions.append(spark.createDataFrame([(r.path, r.length) for r in news], LEDGER), f"{target}/files", load)
    return loaded_rows(spark, target, schema)


def _lines(spark: SparkSession, target: str, kind: str, schema: StructType) -> DataFrame:
    stored = StructType(list(schema.fields)).add("load", "long").add("kind", "string")
    return (read_stored(spark, f"{target}/lines", stored)
            .where((F.col("kind") == kind) & (F.col("load") <= versions.last_number(spark, f"{target}/files"))).select(schema.names))


def loaded_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The typed rows of all loads."""
    return _lines(spark, target, "row", schema)


def rejected_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines that could not be loaded: (file_name, line, reason), as often as they were received."""
    return _lines(spark, target, "rejected", REJECTED)
