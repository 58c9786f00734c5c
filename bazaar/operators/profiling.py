"""Table-agnostic profiling of raw tables.

Each operator returns a DataFrame. Counting operators answer many questions in
one aggregate, so a table is scanned once per report rather than once per
question; grouped ones rely on partial aggregation, which keeps a value that
covers a large share of rows from landing whole in one task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from bazaar.functions import days_between, digit_count, hours_between, minutes_between, share_pct
from bazaar.schemas import MILESTONES


def _unpivot_row(row: DataFrame, entries) -> DataFrame:
    """Turn a one-row aggregate into rows, one per struct in ``entries``."""
    return row.select(F.inline(F.array(*entries)))


def row_count(df: DataFrame) -> DataFrame:
    """Table size, one row with n_rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def table_row_counts(tables: dict) -> DataFrame:
    """One row per named table with its size."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows in the stated order (a top-n, planned as a per-partition take)."""
    if order_by:
        df = df.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    return df.limit(n)


def key_cardinality(df: DataFrame, cols) -> DataFrame:
    """Row count beside exact distinct counts of each key column (NULL ignored)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_distinct(c).alias(f"n_{c}") for c in cols])


def non_null_counts(df: DataFrame, cols=None) -> DataFrame:
    """Row count and populated values per column, named ``nn_<column>``."""
    cols = cols or df.columns
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"nn_{c}") for c in cols])


def null_profile(df: DataFrame, cols=None) -> DataFrame:
    """NULL count and percentage per column, from one scan."""
    cols = cols or df.columns
    row = df.agg(F.count(F.lit(1)).alias("__total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"),
                        F.col("__total").alias("total_rows")) for i, c in enumerate(cols)]
    return (_unpivot_row(row, entries)
            .withColumn("null_pct", share_pct("null_count", "total_rows")))


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Whole rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The stored domain of a column; NULL is one value."""
    return df.select(col).distinct()


def value_frequencies(df: DataFrame, col: str) -> DataFrame:
    """Rows per stored value, largest first; NULL is one value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")).orderBy(F.desc("n_rows"), col)


def dirty_strings(df: DataFrame, col: str, placeholders=("", "none"), keep=()) -> DataFrame:
    """Rows whose value is NULL, a placeholder (exact) or padded with outer spaces."""
    c = F.col(col)
    return df.where(c.isNull() | c.isin(list(placeholders)) | (c != F.trim(c))).select(*keep, col)


def length_profile(df: DataFrame, col: str, name: str = "length") -> DataFrame:
    """Distinct lengths of a value written as text, with their row counts."""
    return (df.groupBy(digit_count(col).alias(name))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def short_codes(df: DataFrame, col: str, width: int = 5, keep=()) -> DataFrame:
    """Rows whose value, written as text, is shorter than ``width``; with current_len."""
    n = digit_count(col)
    return df.where(n < width).select(*keep, col, n.alias("current_len"))


def value_ranges(df: DataFrame, cols) -> DataFrame:
    """Minimum and maximum of each column, one row per column, from one scan."""
    row = df.agg(*[F.min(c).alias(f"__lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"__hi{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__lo{i}").alias("min_value"),
                        F.col(f"__hi{i}").alias("max_value")) for i, c in enumerate(cols)]
    return _unpivot_row(row, entries)


def out_of_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL value lies outside ``[lo, hi]``."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.between(lo, hi))


def count_where(df: DataFrame, **predicates: Column) -> DataFrame:
    """One row with a count per named predicate (0, never NULL, when none match)."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def rows_with_value(df: DataFrame, col: str, value) -> DataFrame:
    """Whole rows where ``col`` equals ``value``."""
    return df.where(F.col(col) == F.lit(value))


def repeated_keys(df: DataFrame, keys, count_col: str = "n_rows") -> DataFrame:
    """Keys found in two or more rows, with counts, most first.

    Most keys share a count, so the keys themselves spread the sort over partitions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1).orderBy(F.desc(count_col), *keys))


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str = None) -> DataFrame:
    """Distinct non-NULL child keys (column ``__key``) that match no parent key.

    The child is reduced to distinct keys first (partial aggregation), so a key
    holding a large share of child rows is shuffled as one row per partition.
    """
    keys = child.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key or key).alias("__key"))
    return keys.join(parents, "__key", "left_anti")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str = None,
                include_null_keys: bool = True) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys reported too unless excluded.

    Two stages: the orphan keys are found on distinct keys, then the child is
    semi-joined with them. Orphan keys are usually few, so adaptive execution
    can broadcast them on their measured size and the child is never shuffled;
    if they are many, the semi join's skew handling splits a hot key.
    """
    orphans = orphan_keys(child, key, parent, parent_key)
    rows = child.join(orphans, F.col(key) == F.col("__key"), "left_semi")
    if include_null_keys:
        rows = rows.unionByName(child.where(F.col(key).isNull()))
    return rows


def late_deliveries(df: DataFrame, due: str, actual: str, days: int = 30) -> DataFrame:
    """Per (due, actual) pair present, rows delivered more than ``days`` calendar days late."""
    return df.groupBy(due, actual).agg(
        F.count_if(days_between(due, actual) > days).alias("very_late_deliveries"))


def future_rows(df: DataFrame, ts: str, as_of=None, name: str = "future_rows") -> DataFrame:
    """Per distinct timestamp, rows dated strictly after ``as_of`` (default: the job's start)."""
    ref = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    return df.groupBy(ts).agg(F.count_if(F.col(ts) > ref).alias(name))


def sequence_violations(df: DataFrame, earlier: str, later: str, key: str = "order_id") -> DataFrame:
    """Rows whose ``earlier`` milestone lies strictly after ``later`` (both non-NULL)."""
    return df.where(F.col(earlier) > F.col(later)).select(key, earlier, later)


def violation_gaps(df: DataFrame, earlier: str, later: str, key: str = "order_id",
                   keep=("order_status",)) -> DataFrame:
    """For rows with ``earlier`` after ``later``: boundaries crossed from ``later`` to ``earlier``."""
    return (df.where(F.col(earlier) > F.col(later))
            .select(key,
                    minutes_between(later, earlier).alias("diff_minutes"),
                    hours_between(later, earlier).alias("diff_hours"),
                    days_between(later, earlier).alias("diff_days"),
                    *keep, earlier, later)
            .orderBy(F.desc("diff_days"), key))


def sequence_summary(df: DataFrame, milestones: dict = None) -> DataFrame:
    """For every ordered pair of milestones: rows reversing it and the largest day gap.

    ``milestones`` maps names to columns in the order they should happen.
    All pairs come from one aggregate over the table.
    """
    milestones = milestones or MILESTONES
    names = list(milestones)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = milestones[a], milestones[b]
        bad = F.col(ca) > F.col(cb)
        aggs += [F.count_if(bad).alias(f"__v{i}"), F.max(F.when(bad, days_between(cb, ca))).alias(f"__g{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(a).alias("earlier"), F.lit(b).alias("later"),
                        F.col(f"__v{i}").alias("violations"), F.col(f"__g{i}").alias("max_gap_days"))
               for i, (a, b) in enumerate(pairs)]
    return _unpivot_row(row, entries)


def issue_counts(df: DataFrame, table_name: str, issues) -> DataFrame:
    """Rows affected per issue of one table, from one scan.

    ``issues`` is a list of (issue, severity, action, predicate).
    """
    row = df.agg(*[F.count_if(pred).alias(f"__i{i}") for i, (_, _, _, pred) in enumerate(issues)])
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(issue).alias("issue"),
                        F.lit(sev).alias("severity"), F.col(f"__i{i}").alias("rows_affected"),
                        F.lit(action).alias("action"))
               for i, (issue, sev, action, _) in enumerate(issues)]
    return _unpivot_row(row, entries)
