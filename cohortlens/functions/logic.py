"""Safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: Column | str, b: Column | str, scale: float = 1.0) -> Column:
    """``a / b * scale``; null when either side is null or ``b`` is zero."""
    return F.try_divide(_col(a), _col(b)) * F.lit(scale)
