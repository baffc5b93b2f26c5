"""Missing-field test for landed text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.specs import NULL_MARKERS


def is_missing(col: Column | str, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """True when the field is null or exactly one of the null markers.

    The comparison is exact: ``' '`` and ``'na'`` are text, ``'NA'`` is missing.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(list(markers))
