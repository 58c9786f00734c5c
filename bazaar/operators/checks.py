"""Declarative data-contract checks.

Each ``check_*`` function returns the violations as a DataFrame; a check
passes when it is empty. ``check_results`` evaluates a whole suite into one small
result table with one row per check:

* not-null, range and accepted-values checks of one table share one scan, and
  only the rows that fail one are counted;
* uniqueness checks are one grouped count each (partial aggregation on the
  map side, so a hot key costs no more than any other);
* relationship checks group child and parent keys together in one count per
  key instead of joining, so a child key holding a large share of rows is
  shuffled as one row per partition; when the parent declares its key unique,
  the same count answers that check too, and the parent key is shuffled once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from bazaar.functions import pack_id
from bazaar.operators.profiling import orphan_rows


def check_not_null(df: DataFrame, column: str, keep=()) -> DataFrame:
    """Rows where ``column`` is NULL, copies each reported, with the ``keep`` columns."""
    return df.where(F.col(column).isNull()).select(*keep, column)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value occurring in two or more rows, with its row count."""
    return (_key_counts(df, column)
            .where(F.col("n_records") > 1)
            .select(F.col(column).cast("string").alias("unique_field"), "n_records"))


def check_unique_combination(df: DataFrame, columns) -> DataFrame:
    """Each combination of ``columns`` found in two or more rows; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def _accepted(column: str, values) -> Column:
    c = F.col(column)
    return c.isNull() | c.isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` (exact comparison), with its row count."""
    return (df.where(~_accepted(column, values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.col(column).cast("string").alias("value_field"), "n_records"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str,
                       keep=()) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key; NULL keys pass.

    Orphan keys are found on distinct child keys first, then the child rows
    behind them are picked with a semi join (see ``profiling.orphan_rows``).
    """
    rows = orphan_rows(child, parent, column, field_name, include_null_keys=False)
    return rows.select(*(keep or child.columns))


def _in_range(column: str, lo=None, hi=None, inclusive: bool = True) -> Column:
    c = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if inclusive else (c < hi))
    return cond


def check_range(df: DataFrame, column: str, lo=None, hi=None, inclusive: bool = True,
                keep=()) -> DataFrame:
    """Rows whose non-NULL value lies outside the bounds, copies each reported."""
    return (df.where(F.col(column).isNotNull() & ~_in_range(column, lo, hi, inclusive))
            .select(*keep, column))


@dataclass(frozen=True)
class Check:
    """One declared check on a model (table)."""

    model: str
    kind: str  # not_null, unique, accepted_values, relationships, accepted_range, unique_combination
    columns: tuple
    values: tuple = ()
    parent: str = ""
    parent_field: str = ""
    lo: object = None
    hi: object = None
    inclusive: bool = True

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


RESULT_SCHEMA = "model string, check_name string, column_name string, failures bigint, passed boolean"


def _counted(rows: DataFrame, model: str, checks, counts) -> DataFrame:
    """One result row per check from a single global aggregate (partial per partition)."""
    entries = [F.struct(F.lit(ck.kind).alias("check_name"), F.lit(ck.column_name).alias("column_name"),
                        n.cast("long").alias("failures")) for ck, n in zip(checks, counts)]
    return (rows.agg(F.array(*entries).alias("__r")).select(F.inline("__r"))
            .select(F.lit(model).alias("model"), "check_name", "column_name", "failures"))


def _row_failures(df: DataFrame, model: str, checks) -> DataFrame:
    """Failures of the not-null, range and accepted-values checks of one table, from one scan.

    Only rows that fail a check are looked at further, so Parquet skips stored parts
    whose statistics show none. They are counted as (check, value) pairs with partial
    aggregation: a check that fails on every row still sends one row per partition
    and value through the shuffle. Not-null and range checks count rows and have no
    value; accepted-values checks count distinct values.
    """
    by_value = [ck.kind == "accepted_values" for ck in checks]
    fails = [~_accepted(ck.columns[0], ck.values) if distinct
             else F.col(ck.columns[0]).isNull() if ck.kind == "not_null"
             else ~_in_range(ck.columns[0], ck.lo, ck.hi, ck.inclusive) for ck, distinct in zip(checks, by_value)]
    values = [F.col(ck.columns[0]).cast("string") if distinct else F.lit(None).cast("string")
              for ck, distinct in zip(checks, by_value)]
    pairs = F.array(*[F.when(f, F.struct(F.lit(i).alias("i"), v.alias("v"))) for i, (f, v) in enumerate(zip(fails, values))])
    failed = (df.where(reduce(Column.__or__, fails)).select(F.explode(pairs).alias("e"))
              .where(F.col("e").isNotNull()).groupBy("e.i", "e.v").agg(F.count(F.lit(1)).alias("n")))
    return _counted(failed, model, checks, [
        F.count_if(F.col("i") == i) if distinct else F.coalesce(F.sum(F.when(F.col("i") == i, F.col("n"))), F.lit(0))
        for i, distinct in enumerate(by_value)])


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column``: shared by uniqueness checks and relationship parents."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))


def _packed(df: DataFrame, columns) -> DataFrame:
    """``df`` with text in ``columns`` packed, for counts that need only tell keys apart."""
    return df.withColumns({c: pack_id(c) for c in columns if df.schema[c].dataType == StringType()})


def _grouped_failures(df: DataFrame, ck: Check) -> DataFrame:
    df = _packed(df, ck.columns)
    if ck.kind == "unique":
        violations = _key_counts(df, ck.columns[0]).where(F.col("n_records") > 1)
    else:
        violations = check_unique_combination(df, list(ck.columns))
    return violations.agg(F.count(F.lit(1)).alias("failures"))


def _relationship_failures(child: DataFrame, ck: Check, parent: DataFrame,
                           parent_unique: bool = False) -> DataFrame:
    """Orphan child rows, and optionally the parent's repeated keys, from one grouped count.

    Child and parent keys are tagged with their side and grouped together by
    key, with partial aggregation on both sides: a key holding a large share
    of child rows crosses the shuffle as one row per partition, and no join is
    needed. A key with child rows and no parent row is orphaned; with
    ``parent_unique``, parent keys found more than once are counted in the
    same pass, which replaces the parent's own uniqueness check.
    """
    col = ck.columns[0]
    key_type = parent.schema[ck.parent_field].dataType
    sides = (child.where(F.col(col).isNotNull())
             .select(F.col(col).cast(key_type).alias("__k"), F.lit(1).alias("__c"), F.lit(0).alias("__p"))
             .unionByName(parent.where(F.col(ck.parent_field).isNotNull())
                          .select(F.col(ck.parent_field).alias("__k"), F.lit(0).alias("__c"),
                                  F.lit(1).alias("__p"))))
    per_key = _packed(sides, ["__k"]).groupBy("__k").agg(F.sum("__c").alias("__c"), F.sum("__p").alias("__p"))
    entries = [F.struct(F.lit(ck.model).alias("model"), F.lit(ck.kind).alias("check_name"),
                        F.lit(ck.column_name).alias("column_name"),
                        F.coalesce(F.sum(F.when(F.col("__p") == 0, F.col("__c"))), F.lit(0))
                        .cast("long").alias("failures"))]
    if parent_unique:
        entries.append(F.struct(F.lit(ck.parent).alias("model"), F.lit("unique").alias("check_name"),
                                F.lit(ck.parent_field).alias("column_name"),
                                F.count_if(F.col("__p") > 1).cast("long").alias("failures")))
    return per_key.agg(F.array(*entries).alias("__r")).select(F.inline("__r"))


def check_results(tables: dict, checks) -> DataFrame:
    """Evaluate ``checks`` against ``tables`` (name -> DataFrame) into one row per check.

    Columns: model, check_name, column_name, failures, passed. Rows keep the
    declaration order. Lazy; one action evaluates every check.
    """
    parts = []
    order = {(ck.model, ck.kind, ck.column_name): i for i, ck in enumerate(checks)}
    by_model = {}
    for ck in checks:
        by_model.setdefault(ck.model, []).append(ck)
    declared_unique = {(ck.model, ck.columns[0]) for ck in checks if ck.kind == "unique"}
    fused_unique = set()
    for model, cks in by_model.items():
        df = tables[model]
        own = [ck for ck in cks if ck.kind in ("not_null", "accepted_range", "accepted_values")]
        if own:
            parts.append(_row_failures(df, model, own))
        for ck in cks:
            if ck.kind != "relationships":
                continue
            target = (ck.parent, ck.parent_field)
            parent_unique = target in declared_unique and target not in fused_unique
            if parent_unique:
                fused_unique.add(target)
            parts.append(_relationship_failures(df, ck, tables[ck.parent], parent_unique))
    for model, cks in by_model.items():
        for ck in cks:
            if ck.kind not in ("unique", "unique_combination") or \
                    (ck.kind == "unique" and (model, ck.columns[0]) in fused_unique):
                continue
            counted = _grouped_failures(tables[model], ck)
            parts.append(counted.select(F.lit(model).alias("model"), F.lit(ck.kind).alias("check_name"),
                                        F.lit(ck.column_name).alias("column_name"), "failures"))
    result = reduce(DataFrame.unionByName, parts)
    position = F.create_map(*[x for (m, k, c), i in order.items()
                              for x in (F.lit(f"{m}|{k}|{c}"), F.lit(i))])
    key = F.concat_ws("|", "model", "check_name", "column_name")
    # One row per check: sorting inside a single partition avoids a range-partitioning job.
    return (result.withColumn("passed", F.col("failures") == 0)
            .withColumn("__pos", position[key])
            .coalesce(1).sortWithinPartitions("__pos").drop("__pos"))
