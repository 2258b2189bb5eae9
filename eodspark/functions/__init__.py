"""Column expressions shared by the operators: rounding, NULL handling, dates."""

from eodspark.functions.dates import format_yyyymmdd, parse_yyyymmdd
from eodspark.functions.numeric import (
    nan_to_null,
    positive_number,
    round_half_even,
    safe_divide,
)

__all__ = [
    "format_yyyymmdd",
    "nan_to_null",
    "parse_yyyymmdd",
    "positive_number",
    "round_half_even",
    "safe_divide",
]
