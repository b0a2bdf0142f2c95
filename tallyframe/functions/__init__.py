"""Column-level building blocks: every function maps Columns to a Column."""

from tallyframe.functions.text import (
    WEEKDAY_LABELS,
    format_record,
    is_whole_number,
    last_field,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    split_fields,
    strip_one_cr,
    tokenize,
    trim_space,
    trim_white,
    weekday_label,
)
from tallyframe.functions.time import hour_start, month_start, utc_date, week_start

__all__ = [
    "WEEKDAY_LABELS",
    "format_record",
    "hour_start",
    "is_whole_number",
    "last_field",
    "month_start",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_int",
    "split_fields",
    "strip_one_cr",
    "tokenize",
    "trim_space",
    "trim_white",
    "utc_date",
    "week_start",
    "weekday_label",
]
