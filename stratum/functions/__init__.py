"""Column expressions used by the cleaning and calendar operators."""

from stratum.functions.dates import (
    date_key,
    day_name,
    floor_day_diff,
    is_weekend,
    iso_week,
    month_name,
    month_start,
)
from stratum.functions.parse import (
    coerce_timestamp,
    is_negative_number,
    is_number_text,
    money_or_zero,
    number_or_zero,
    parse_number,
    to_money,
)
from stratum.functions.text import (
    EDGE_SPACE,
    MISSING_TOKENS,
    missing_to_null,
    strip_lower,
    strip_space,
    strip_upper,
)

__all__ = [
    "EDGE_SPACE",
    "MISSING_TOKENS",
    "coerce_timestamp",
    "date_key",
    "day_name",
    "floor_day_diff",
    "is_negative_number",
    "is_number_text",
    "is_weekend",
    "iso_week",
    "missing_to_null",
    "money_or_zero",
    "month_name",
    "month_start",
    "number_or_zero",
    "parse_number",
    "strip_lower",
    "strip_space",
    "strip_upper",
    "to_money",
]
