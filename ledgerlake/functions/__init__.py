"""Column-level functions: parsing landed text, normalising names, money and dates."""

from ledgerlake.functions.dates import date_key, month_start
from ledgerlake.functions.numbers import bucket, exact_mean, exact_sum, pct_change, zero_if_null
from ledgerlake.functions.parsing import (
    amount_parses,
    landing_day,
    parse_amount,
    parse_dotted_date,
    parse_iso_date,
    parse_long,
    parse_order_date,
    strict_cast,
)
from ledgerlake.functions.text import (
    full_name,
    normalize_code,
    normalize_name,
    normalize_status,
    strip_blanks,
    strip_line,
)

__all__ = [
    "amount_parses",
    "bucket",
    "date_key",
    "exact_mean",
    "exact_sum",
    "full_name",
    "landing_day",
    "month_start",
    "normalize_code",
    "normalize_name",
    "normalize_status",
    "parse_amount",
    "parse_dotted_date",
    "parse_iso_date",
    "parse_long",
    "parse_order_date",
    "pct_change",
    "strict_cast",
    "strip_blanks",
    "strip_line",
    "zero_if_null",
]
