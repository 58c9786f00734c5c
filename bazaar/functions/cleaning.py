"""String cleaning for customer addresses."""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_zip(zip_code, width: int = 5) -> Column:
    """Integer postal prefix as text, left-padded with '0' to ``width``.

    The export stored the prefix as a number, so '01310' arrived as 1310.
    ``lpad`` also cuts longer text to its first ``width`` characters; NULL stays NULL.
    """
    return F.lpad(_col(zip_code).cast("string"), width, "0")


def clean_city(city) -> Column:
    """Outer ASCII spaces removed, then lower-cased. Placeholders such as '' are kept."""
    return F.lower(F.trim(_col(city)))


def clean_state(state) -> Column:
    """Outer ASCII spaces removed, then upper-cased. Unknown codes are kept."""
    return F.upper(F.trim(_col(state)))


def digit_count(number) -> Column:
    """Characters of a number written as decimal text without padding."""
    return F.length(_col(number).cast("string"))
