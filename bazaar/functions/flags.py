"""Row-level quality flags and value recoding.

Every flag is written as ``when(bad, False).otherwise(True)``: a comparison that
is unknown because of a NULL falls through to ``True``, so flags are never NULL.
"""

from functools import reduce

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(column, mapping: dict) -> Column:
    """Replace listed values exactly (case-sensitive); keep every other value and NULL."""
    c = _col(column)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def payment_value_valid(value, payment_type, zero_ok_type: str = "voucher") -> Column:
    """False for a negative value and for a zero whose non-NULL type is not a voucher."""
    v, t = _col(value), _col(payment_type)
    return (F.when(v < 0, False)
            .when((v == 0) & t.isNotNull() & (t != F.lit(zero_ok_type)), False)
            .otherwise(True))


def date_sequence_valid(*milestones) -> Column:
    """False when any earlier milestone lies after any later one (all pairs, not neighbours)."""
    cols = [_col(m) for m in milestones]
    bad = [cols[i] > cols[j] for i in range(len(cols)) for j in range(i + 1, len(cols))]
    if not bad:
        return F.lit(True)
    return F.when(reduce(lambda a, b: a | b, bad), False).otherwise(True)


# Statuses that need no approval, and those that need approval but no carrier hand-over.
NO_APPROVAL_NEEDED = ["canceled", "created", "processing", "unavailable"]
NO_CARRIER_NEEDED = NO_APPROVAL_NEEDED + ["invoiced", "approved"]


def null_delivery_consistent(status, approved, carrier, delivered) -> Column:
    """False when a milestone that the status requires is NULL.

    Use the lower-cased status. A NULL status requires nothing; an unlisted
    non-NULL status (for example 'delivered ' with its space) requires approval
    and carrier hand-over; only 'delivered' requires the delivery time.
    """
    s = _col(status)
    return (F.when(_col(approved).isNull() & s.isNotNull() & ~s.isin(NO_APPROVAL_NEEDED), False)
            .when(_col(carrier).isNull() & s.isNotNull() & ~s.isin(NO_CARRIER_NEEDED), False)
            .when(_col(delivered).isNull() & (s == F.lit("delivered")), False)
            .otherwise(True))
