"""Cutting text to a declared width."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_chars(col: Column, width: int) -> Column:
    """The first ``width`` characters (Unicode code points) of the text."""
    return F.substring(col, 1, width)


def truncate_bytes(col: Column, width: int) -> Column:
    """The longest prefix of the text whose UTF-8 encoding fits in ``width`` bytes.

    The text is cut between characters: bytes that continue one stay with it.
    """
    data = col.cast("binary")
    keep = F.lit(max(0, width - 3))
    for n in range(max(0, width - 2), width + 1):
        next_byte = F.hex(F.substring(data, n + 1, 1))
        keep = F.when(~next_byte.rlike("^[89AB]"), n).otherwise(keep)
    return F.when(F.octet_length(col) <= width, col).otherwise(F.substr(data, F.lit(1), keep).cast("string"))
