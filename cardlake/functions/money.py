"""Money text such as ``$1,603.30``, ``$-12.00`` or ``($7.50)`` to DECIMAL(12,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
MAX_INTEGER_DIGITS = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str, compat: bool = False) -> Column:
    """Parse money text to DECIMAL(12,2), never raising.

    Everything but digits and dots is removed. By default a ``-`` or ``(``
    anywhere in the text makes the value negative, and text with no digit,
    more than one dot or more than ten integer digits gives NULL. The cast
    rounds half-up to cents.

    ``compat=True`` drops the sign instead (``$-5.00`` becomes 5.00), matching
    the legacy arithmetic.
    """
    text = _col(c)
    digits = F.regexp_replace(text, r"[^0-9.]+", "")
    if compat:
        return digits.try_cast(MONEY)
    # Each step is used once: a filter on the amount would compute a repeated one again. Other text gives "", which is no number.
    magnitude = F.regexp_extract(digits, rf"^[0-9]{{0,{MAX_INTEGER_DIGITS}}}(\.[0-9]*)?$", 0).try_cast(MONEY)
    negative = text.contains("-") | text.contains("(")
    return F.when(negative, -magnitude).otherwise(magnitude)
