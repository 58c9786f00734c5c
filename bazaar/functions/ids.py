"""Ids in half the room while rows are joined or grouped by them."""

from pyspark.sql import Column, functions as F

# Leads the bytes of an id that was hexadecimal; UTF-8 text never holds this byte.
HEX_MARK = "ff"


def pack_id(name: str) -> Column:
    """The text of column ``name`` as bytes, under the same name: two per byte for lower-case hexadecimal digits, else as they are.

    Any text is allowed. Packed ids are equal exactly if the texts are, but don't sort like them.
    """
    marked = F.concat(F.lit(HEX_MARK), F.col(name))
    packed = F.unhex(marked)
    return F.when(F.lower(F.hex(packed)) == marked, packed).otherwise(F.col(name).cast("binary")).alias(name)


def unpack_id(name: str) -> Column:
    """The text that ``pack_id`` was given, under the same name."""
    packed = F.col(name)
    was_hex = F.startswith(packed, F.unhex(F.lit(HEX_MARK)))
    return F.when(was_hex, F.lower(F.hex(F.substr(packed, F.lit(2))))).otherwise(packed.cast("string")).alias(name)
