"""Change feeds: what differs between two versions of a table, and how to apply it."""

from pyspark.sql import DataFrame, functions as F


def table_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: the key, ``change``, ``changed_columns`` and the new values of all other columns.

    ``change`` is 'added', 'removed' or 'changed'; only the last has ``changed_columns``, their names joined by
    commas in table order. NULL equals NULL, and texts differ by case and spaces. A removed row has NULL
    values. Both versions need the same columns and a key that is neither NULL nor repeated.
    """
    values = [c for c in newer.columns if c != key]
    row = lambda df, name: df.select(key, F.struct(*values).alias(name))
    both = row(older, "old").join(row(newer, "new"), key, "full")
    changed = F.concat_ws(",", *[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed != "", "changed"))
    return (both.withColumn("change", change).where("change is not null")
            .select(key, "change", F.when(F.col("change") == "changed", changed).alias("changed_columns"), "new.*"))


def apply_changes(older: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The newer version of a table, from the older one and the feed of changes between them."""
    return (older.join(changes.select(key), key, "left_anti").select(older.columns)
            .unionByName(changes.where("change != 'removed'").select(older.columns)))
