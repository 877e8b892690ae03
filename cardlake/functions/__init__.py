"""Column-level functions: each takes and returns a ``Column`` built from Spark built-ins."""

from cardlake.functions.dates import (
    event_time_utc,
    expiry_flag,
    month_end,
    month_name,
    month_start,
    parse_event_date,
)
from cardlake.functions.money import parse_money
from cardlake.functions.ratios import safe_ratio
from cardlake.functions.text import chip_usage, normalize_text, parse_yes_no, postal_code

__all__ = [
    "chip_usage",
    "event_time_utc",
    "expiry_flag",
    "month_end",
    "month_name",
    "month_start",
    "normalize_text",
    "parse_event_date",
    "parse_money",
    "parse_yes_no",
    "postal_code",
    "safe_ratio",
]
