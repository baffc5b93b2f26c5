"""Conversion of landed number text to integer keys.

A key is accepted when it is an ASCII decimal number, with optional spaces
around it, an optional sign, fraction and exponent. Its value is truncated
toward zero and must fit the target integer type. Spark's own casts are more
lenient (they accept non-ASCII digits, for one), so the shape is checked with
a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, ShortType, ByteType

# Shape of an accepted number: spaces, sign, digits with optional fraction, exponent.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_PLAIN_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
# Sign and integer digits, fraction digits and exponent of a number.
_INTEGER_PART = r"^ *([+-]?)([0-9]*)"
_FRACTION_PART = r"\.([0-9]*)"
_EXPONENT_PART = r"[eE]([+-]?[0-9]+)"


def is_decimal_text(col: Column) -> Column:
    """True when the text has the shape of an accepted decimal number."""
    return col.rlike(DECIMAL_PATTERN)


def integer_value(col: Column, dtype: DataType = LongType()) -> Column:
    """The number's value truncated toward zero, as ``dtype``; null when it does not convert.

    Numbers are truncated on their text, which is exact for any length. An
    exponent moves the point over the digits first.
    """
    sign = F.regexp_extract(col, _INTEGER_PART, 1)
    digits = F.regexp_extract(col, _INTEGER_PART, 2)
    plain = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(
        F.concat(sign, digits).try_cast("bigint")
    )
    # Beyond all digits of the text and those of the widest integer, a larger exponent changes nothing.
    reach = F.length(col) + 20
    exponent = F.regexp_extract(col, _EXPONENT_PART, 1).try_cast("decimal(38,0)")
    shift = F.greatest(-reach, F.least(reach, exponent)).cast("int")
    fraction = F.regexp_extract(col, _FRACTION_PART, 1)
    moved = F.when(shift >= 0, F.concat(digits, F.rpad(fraction, shift, F.lit("0")))).otherwise(
        F.left(digits, F.greatest(F.length(digits) + shift, F.lit(0)))
    )
    scientific = F.when(moved == "", F.lit(0).cast("bigint")).otherwise(F.concat(sign, moved).try_cast("bigint"))
    # Most keys are bare digits: removing the digits leaves nothing, and up to 18 of
    # them always fit 64 bits, so the cast is exact and no pattern needs to run.
    bare_digits = (F.translate(col, "0123456789", "") == "") & F.length(col).between(1, 18)
    as_long = (
        F.when(bare_digits, col.cast("bigint"))
        .when(col.rlike(_PLAIN_PATTERN), plain)
        .when(col.rlike(DECIMAL_PATTERN), scientific)
        .otherwise(F.lit(None).cast("bigint"))
    )
    if isinstance(dtype, LongType):
        return as_long
    if isinstance(dtype, (IntegerType, ShortType, ByteType)):
        return as_long.try_cast(dtype)
    raise TypeError(f"integer_value does not produce {dtype.simpleString()}")
