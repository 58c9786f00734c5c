"""Landing of order CSV files delivered as raw text lines.

A line is parsed with Spark built-ins only (regular expressions, ``split``,
``transform``, ``try_cast``), so parsing runs inside generated code on every
executor. Lines that cannot be loaded are kept with a reason instead of being
dropped, and a line repeated within or across files loads once.

Line rules:

* a leading byte-order mark and a trailing carriage return are removed;
* blank lines and lines equal to the header are skipped;
* fields split on commas outside double quotes; surrounding quotes are
  removed; an empty field is NULL;
* a data line is good with exactly eight fields, a non-empty order id and
  every non-empty timestamp a valid ``yyyy-MM-dd HH:mm:ss``.
"""

from pyspark.sql import Column, DataFrame, functions as F

from bazaar.schemas import ORDER_CSV_HEADER, RAW_ORDERS
from bazaar.sources.tables import read_stored

N_FIELDS = len(RAW_ORDERS.fields)
ORDER_COLUMNS = [f.name for f in RAW_ORDERS.fields]
TIMESTAMP_COLUMNS = ORDER_COLUMNS[3:]

# Stands for a comma outside quotes while a line is split: two code points that no text may hold.
FIELD_END = "\ufdd0\ufdd1"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _clean(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def _split_fields(line: Column) -> Column:
    """Split on commas outside double quotes: those with an even number of quotes after them.

    The parts between quotes are looked at once each, so the time grows with the line's length only.
    """
    from_end = F.transform(F.reverse(F.split(line, '"', -1)), lambda part, quotes: F.when(
        quotes % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_END))).otherwise(part))
    return F.split(F.array_join(F.reverse(from_end), '"'), FIELD_END, -1)


def _valid_timestamp(text: Column) -> Column:
    """True for a real date-time written exactly as yyyy-MM-dd HH:mm:ss (2017-02-30 fails)."""
    return F.coalesce(text.rlike(TIMESTAMP_TEXT) & text.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: adds ``kind`` (blank, header, good, bad), ``reason`` and typed fields."""
    clean = _clean(F.col("line"))
    fields = F.transform(_split_fields(clean),
                         lambda f: F.nullif(F.regexp_replace(f, '^"(.*)"$', "$1"), F.lit("")))
    # The split runs once per line inside a generator: filters and projections above it
    # read its output instead of re-evaluating the regular expression for every field.
    staged = lines.select("file_name", "line_no", "line", F.inline(F.array(F.struct(
        clean.alias("__clean"), fields.alias("__f")))))
    f = F.col("__f")

    def field(i):
        return F.get(f, i)

    ts_ok = [field(i).isNull() | _valid_timestamp(field(i)) for i in range(3, N_FIELDS)]
    all_ts_ok = ts_ok[0]
    for c in ts_ok[1:]:
        all_ts_ok = all_ts_ok & c
    reason = (F.when(F.size(f) != N_FIELDS, F.lit("field_count"))
              .when(field(0).isNull(), F.lit("missing_key"))
              .when(~all_ts_ok, F.lit("bad_timestamp")))
    kind = (F.when(F.trim(F.col("__clean")) == "", F.lit("blank"))
            .when(F.col("__clean") == ORDER_CSV_HEADER, F.lit("header"))
            .when(reason.isNull(), F.lit("good"))
            .otherwise(F.lit("bad")))
    typed = [field(i).alias(c) if i < 3 else field(i).try_cast("timestamp_ntz").alias(c)
             for i, c in enumerate(ORDER_COLUMNS)]
    return staged.select("file_name", "line_no", "line", kind.alias("kind"), reason.alias("reason"), *typed)


def rejected_order_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: every data line that cannot be loaded, with its reason; repeats each reported."""
    return (parse_order_lines(lines).where(F.col("kind") == "bad")
            .select("file_name", "line_no", "line", "reason"))


def good_order_rows(lines: DataFrame) -> DataFrame:
    """Typed order rows, one per order id, taken from its first good line (file name, line number)."""
    good = parse_order_lines(lines).where(F.col("kind") == "good")
    first = F.min(F.struct("file_name", "line_no", *ORDER_COLUMNS[1:]))
    return (good.groupBy("order_id").agg(first.alias("r"))
            .select("order_id", *[F.col(f"r.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
                    F.col("r.file_name").alias("file_name"), F.col("r.line_no").alias("line_no")))


def append_new_orders(rows: DataFrame, table_path: str) -> DataFrame:
    """Append rows whose order id is not yet in the bronze table at ``table_path``; return the table.

    A rerun over the same files finds every order id already present and adds nothing.
    """
    spark = rows.sparkSession
    existing = read_stored(spark, table_path, rows.schema).select("order_id")
    rows.join(existing, "order_id", "left_anti").write.mode("append").parquet(table_path)
    return read_stored(spark, table_path, rows.schema)
