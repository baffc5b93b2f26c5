"""Reading hire times from landed text and writing them back as text.

Accepted forms, in the order they are tried:

* ``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss``
  with an optional fraction, then optionally ``Z`` or a ``+HH:mm``/``-HH:mm``
  offset. The offset is dropped and the wall clock kept; fractions are kept
  to the microsecond.
* ``MM/dd/yyyy``
* ``yyyyMMdd``

Each form is rewritten to ``yyyy-MM-dd HH:mm:ss[.ffffff]`` and cast to
``TIMESTAMP_NTZ`` with ``try_cast``, which rejects impossible dates and times.
Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text forms and their rewrite to yyyy-MM-dd HH:mm:ss[.ffffff].
ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:(\.[0-9]{1,6})[0-9]*)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z"
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
# Whole-second text as a snapshot stores it.
WHOLE_SECOND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _canonical(col: Column) -> Column:
    # The two commonest forms are recognised by their separators, without a pattern.
    shape = F.translate(col, "0123456789", "0000000000")
    utc = shape == "0000-00-00T00:00:00Z"
    plain = shape == "0000-00-00 00:00:00"
    return (
        F.when(utc, F.concat(F.substring(col, 1, 10), F.lit(" "), F.substring(col, 12, 8)))
        .when(plain, col)
        .when(col.rlike(ISO_DATETIME), F.regexp_replace(col, ISO_DATETIME, "$1 $2$3"))
        .when(col.rlike(ISO_DATE), F.concat(col, F.lit(" 00:00:00")))
        .when(col.rlike(US_DATE), F.regexp_replace(col, US_DATE, "$3-$1-$2 00:00:00"))
        .when(col.rlike(COMPACT_DATE), F.regexp_replace(col, COMPACT_DATE, "$1-$2-$3 00:00:00"))
    )


def parse_time_text(col: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` a landed text denotes, or null when it is no valid time."""
    return _canonical(col).try_cast("timestamp_ntz")


def parse_whole_second_text(col: Column) -> Column:
    """The time of a strict ``yyyy-MM-dd HH:mm:ss`` text, or null when it is not one."""
    return F.when(col.rlike(WHOLE_SECOND), col.try_cast("timestamp_ntz"))


def whole_second_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp's wall clock, fraction truncated.

    Casting ``TIMESTAMP_NTZ`` to text never consults the session time zone,
    unlike ``date_format``.
    """
    return F.substring(col.cast("timestamp_ntz").cast("string"), 1, 19)
