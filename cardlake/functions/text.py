"""Text normalisation: places, brands, postal codes, entry methods and yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw entry-method labels, compared upper-cased.
CHIP_LABEL = "CHIP TRANSACTION"
SWIPE_LABEL = "SWIPE TRANSACTION"
ONLINE_LABEL = "ONLINE TRANSACTION"
# The literal text some upstream systems write instead of a null.
NULL_TEXT = "NULL"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Trim outer spaces and upper-case (cities, states, brands, card types)."""
    return F.upper(F.trim(_col(c)))


def postal_code(c: Column | str, compat: bool = False, missing: str = "ONLINE") -> Column:
    """Postal code as text; NULL becomes ``missing`` (online payments have none).

    Codes read through a float come as ``2134.0``: by default the trailing
    ``.0`` is removed and all-digit codes of 1-4 digits regain their leading
    zeros. ``compat=True`` keeps the text as delivered.
    """
    text = _col(c)
    if compat:
        return F.coalesce(text, F.lit(missing))
    stripped = F.regexp_replace(text, r"\.0$", "")
    padded = F.when(stripped.rlike(r"^[0-9]{1,4}$"), F.lpad(stripped, 5, "0")).otherwise(stripped)
    return F.coalesce(padded, F.lit(missing))


def chip_usage(c: Column | str, compat: bool = False) -> Column:
    """Whether a payment used the chip: ``'Yes'``, ``'No'`` or NULL.

    Matching ignores case but not spaces. By default a chip payment is
    ``'Yes'`` and swipe or online payments are ``'No'``. ``compat=True``
    reproduces the legacy mapping: swipe and online are ``'Yes'``, the
    text ``null`` is ``'No'`` and chip payments are NULL.
    """
    label = F.upper(_col(c))
    if compat:
        return F.when(label.isin(SWIPE_LABEL, ONLINE_LABEL), F.lit("Yes")).when(label == NULL_TEXT, F.lit("No"))
    return F.when(label == CHIP_LABEL, F.lit("Yes")).when(label.isin(SWIPE_LABEL, ONLINE_LABEL), F.lit("No"))


def parse_yes_no(c: Column | str) -> Column:
    """``yes`` -> true, ``no`` -> false ignoring case (not spaces); anything else NULL.

    A plain boolean cast would also accept ``1`` or ``true``, which raw card
    files do not use for these flags.
    """
    label = F.upper(_col(c))
    return F.when(label == "YES", F.lit(True)).when(label == "NO", F.lit(False))
