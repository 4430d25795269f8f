"""Column-level rules (casts, text cleaning, dates) used across the models."""

from rentwise.functions.rules import (
    DECIMAL_NUMBER,
    MONTH_NAMES,
    RELEASE_MONTH_ABBREVIATIONS,
    collapse_whitespace,
    date_text_value,
    guarded_ratio,
    integer_rule,
    is_decimal_text,
    last_segment,
    lenient_date,
    month_name,
    month_start,
    number_rule,
    round_half_away,
    strip_spaces,
    strip_whitespace,
    utc_date,
)

__all__ = [
    "DECIMAL_NUMBER", "MONTH_NAMES", "RELEASE_MONTH_ABBREVIATIONS", "collapse_whitespace",
    "date_text_value", "guarded_ratio", "integer_rule", "is_decimal_text", "last_segment",
    "lenient_date", "month_name", "month_start", "number_rule", "round_half_away",
    "strip_spaces", "strip_whitespace", "utc_date",
]
