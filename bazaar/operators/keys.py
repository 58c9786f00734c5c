"""Duplicate and hot-key finders for the payments feed.

Everything is a grouped count with partial aggregation, so a key that holds a
large share of all rows costs one row per input partition in the shuffle.
"""

from pyspark.sql import DataFrame, Window, functions as F


def exact_copies(df: DataFrame, cols=None, count_col: str = "n_copies") -> DataFrame:
    """Each distinct full row (NULL equal to NULL) found two or more times, with its count."""
    cols = list(cols or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= 2))


def conflicting_keys(df: DataFrame, keys, value_col: str) -> DataFrame:
    """Keys whose rows are not all identical: distinct versions, rows, and value extremes.

    Two grouped counts instead of a distinct aggregate: first one row per
    distinct full row with its count, then one row per key.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (versions.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("__n").alias("n_rows"),
                 F.min(value_col).alias("min_value"), F.max(value_col).alias("max_value"))
            .where(F.col("n_versions") > 1))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key (copies counted)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def top_keys(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most rows, ties by key ascending, with 1-based position."""
    order = [F.desc("n_rows"), F.asc(key)]
    top = key_counts(df, key).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), key, "n_rows")


def heavy_keys(df: DataFrame, key: str, share: float = 0.0075) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their exact row counts.

    The table size is one scalar (a single count); the per-key counts stay
    distributed and only the heavy keys survive the filter. With the default
    share, every key above 1% of rows is reported and none below 0.5%.
    """
    total = df.count()
    return key_counts(df, key).where(F.col("n_rows") > F.lit(total * share)).select(key, "n_rows")
