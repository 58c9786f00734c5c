"""Exact decimal ratios with half-up rounding."""

from decimal import Decimal

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to(x, places: int, precision: int) -> Column:
    """Round half away from zero to ``places`` and fix the type to decimal(precision, places)."""
    return F.round(_col(x), places).cast(f"decimal({precision},{places})")


def exact_mean(total, count, places: int, precision: int = 18) -> Column:
    """``total / count`` in decimal arithmetic, rounded half-up; NULL when ``count`` is 0.

    The count is widened to decimal(20,0), so the quotient is exact to many more
    places than kept before rounding.
    """
    return round_to(F.try_divide(_col(total), _col(count).cast("decimal(20,0)")), places, precision)


def integer_mean(total, count, places: int, precision: int = 12) -> Column:
    """Mean of an integer column from its sum and count, exact then rounded half-up.

    A plain ``avg`` of integers is a double; this stays decimal.
    """
    return exact_mean(_col(total).cast("decimal(20,0)"), count, places, precision)


def share_pct(part, total, places: int = 2, precision: int = 5) -> Column:
    """``100 * part / total`` rounded half-up, for ``0 <= part <= total``.

    Computed as one exact integral division,
    ``(2 * 100 * 10**places * part + total) div (2 * total)``, which is the
    half-up rounded share counted in units of ``10**-places``. Works for counts
    and for decimals of one scale. NULL when ``total`` is zero or NULL.
    """
    p, t = _col(part), _col(total)
    factor = 2 * 100 * 10 ** places
    units = F.when(t != 0, F.call_function("div", p * factor + t, t * 2))
    return (units.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))).cast(
        f"decimal({precision},{places})")
