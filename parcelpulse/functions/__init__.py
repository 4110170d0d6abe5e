"""Column expressions shared by every operator: id and number rules, label cleaning,
date parsing, business days, delivery predicates and rate arithmetic."""

from .dates import DATE_FORMATS, business_days, is_bad_date, parse_date_as, parse_mixed_date, utc_wall_clock
from .measures import count_where, is_delivered, is_failed, is_otif, lead_time_days, pct, ratio
from .text import (
    clean_label,
    clean_label_or_unknown,
    digits_as,
    is_blank_label,
    is_unknown_label,
    label_or_unknown,
    squeeze_spaces,
    trim_spaces,
    trimmed_or_null,
    usable_id,
)

__all__ = [
    "DATE_FORMATS",
    "business_days",
    "clean_label",
    "clean_label_or_unknown",
    "count_where",
    "digits_as",
    "is_bad_date",
    "is_blank_label",
    "is_unknown_label",
    "is_delivered",
    "is_failed",
    "is_otif",
    "label_or_unknown",
    "lead_time_days",
    "parse_date_as",
    "parse_mixed_date",
    "pct",
    "ratio",
    "squeeze_spaces",
    "trim_spaces",
    "trimmed_or_null",
    "usable_id",
    "utc_wall_clock",
]
