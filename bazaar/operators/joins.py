"""Joins of rows with one row per key, safe for keys that hold a large share of all rows."""

from pyspark.sql import DataFrame, functions as F

#: A key is hot with more than one over this part of all rows, so there can't be more of them, and more than ``FEW`` rows.
HOT_KEYS = 1000
FEW = 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str, n_rows: str) -> DataFrame:
    """Inner join of ``rows`` with ``totals``, which has one row per key and, in ``n_rows``, how many rows the key has.

    Rows of hot keys stay where they are and meet a broadcast table of at most ``HOT_KEYS`` rows;
    all others are shuffled by key. ``totals`` is read several times: pass a stored table. Its count is left out of the result.
    """
    all_rows, most = totals.agg(F.coalesce(F.sum(n_rows), F.lit(0)), F.coalesce(F.max(n_rows), F.lit(0))).first()
    border = max(FEW, all_rows // HOT_KEYS)
    if most <= border:
        return rows.join(totals.drop(n_rows), key)
    hot = F.col(n_rows) > F.lit(border)
    few, many = F.broadcast(totals.where(hot).drop(n_rows)), totals.where(~hot).drop(n_rows)
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(many, key))
