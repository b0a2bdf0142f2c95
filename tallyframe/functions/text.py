"""Text column functions for delimited records.

All functions build Catalyst expressions, so they run inside whole-stage code
generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-of-week labels, Sunday first, as used in every trip report; Thursday is THR.
WEEKDAY_LABELS = ("SUN", "MON", "TUE", "WED", "THR", "FRI", "SAT")

# English month abbreviations accepted in 'd MMM yyyy' dates, January first.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DOUBLE_NUMBER = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(literal: str) -> str:
    """A Java regex that matches ``literal`` exactly."""
    return "\\Q" + literal + "\\E"


def strip_one_cr(text: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(_col(text), "\r\\z", "")


def trim_space(text: Column | str) -> Column:
    """Remove surrounding space characters."""
    return F.regexp_replace(_col(text), r"^ +| +\z", "")


def trim_white(text: Column | str) -> Column:
    """Remove surrounding white space: spaces, tabs, carriage returns, line feeds."""
    return F.regexp_replace(_col(text), r"^\s+|\s+\z", "")


def squeeze_white(text: Column | str) -> Column:
    """Make each run of white space (any in Unicode) one space, with none at the ends."""
    return F.trim(F.regexp_replace(_col(text), r"\p{IsWhite_Space}+", " "))


def strip_white(text: Column | str) -> Column:
    """Remove surrounding white space of any kind in Unicode; white space inside stays."""
    return F.regexp_replace(_col(text), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def split_fields(text: Column | str, sep: str, keep_trailing: bool = False) -> Column:
    """Split on a literal delimiter of any length.

    Inner empty fields are kept. Trailing empty fields are dropped unless
    ``keep_trailing`` is set, and an empty string then gives no fields.
    """
    parts = F.split(_col(text), _quote(sep), -1)
    if keep_trailing:
        return parts
    last_filled = F.array_max(F.transform(parts, lambda x, i: F.when(x == "", F.lit(0)).otherwise(i + 1)))
    return F.slice(parts, 1, F.coalesce(last_filled, F.lit(0)))


def tokenize(text: Column | str, chars: str = "|") -> Column:
    """Split on any one of ``chars`` and drop empty tokens; no trimming.

    A null text gives an empty list.
    """
    cls = "[" + "".join(c if c.isalnum() else "\\" + c for c in chars) + "]"
    return F.array_remove(F.split(F.coalesce(_col(text), F.lit("")), cls, -1), "")


def last_field(fields: Column | str, start: int = 1) -> Column:
    """The last non-empty field at 1-based position ``start`` or later, else null."""
    tail = F.slice(_col(fields), start, F.greatest(F.size(_col(fields)) - start + 1, F.lit(0)))
    return F.try_element_at(F.array_remove(tail, ""), F.lit(-1))


def is_whole_number(text: Column | str) -> Column:
    """True when the text is an optionally signed run of digits, spaces allowed around it."""
    return trim_space(text).rlike(_WHOLE_NUMBER)


def parse_int(text: Column | str) -> Column:
    """Signed 32-bit integer, surrounding spaces allowed; null when malformed or out of range."""
    t = trim_space(text)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("int"))


def parse_long(text: Column | str) -> Column:
    """Signed 64-bit integer, surrounding spaces allowed; null when malformed."""
    t = trim_space(text)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """A plain decimal number (no exponent, no NaN) after trimming white space, as a double."""
    t = trim_white(text)
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))


def parse_double(text: Column | str) -> Column:
    """A double after trimming white space: decimals, exponents, NaN and Infinity."""
    t = trim_white(text)
    return F.when(t.rlike(_DOUBLE_NUMBER), t.try_cast("double"))


def parse_date(text: Column | str) -> Column:
    """Parse a report date; null when it is not a real date in an accepted layout.

    Accepted: ``M/d/yyyy`` optionally followed by `` H:mm`` or `` H:mm:ss``,
    ``yyyy/M/d`` and ``d MMM yyyy`` with English month abbreviations. Years
    have four digits. The time of day is dropped and no time zone applies.
    """
    t = _col(text)
    us = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?\z"
    ymd = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
    dmy = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})\z"
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month_no = F.array_position(months, F.upper(F.regexp_extract(t, dmy, 2)))

    def iso(y: Column, m: Column, d: Column) -> Column:
        return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")

    hour = F.regexp_extract(t, us, 5)
    minute = F.regexp_extract(t, us, 6)
    second = F.regexp_extract(t, us, 8)
    time_ok = (
        (hour == "")
        | (
            (hour.try_cast("int") <= 23)
            & (minute.try_cast("int") <= 59)
            & ((second == "") | (second.try_cast("int") <= 59))
        )
    )
    return (
        F.when(t.rlike(us) & time_ok,
               iso(F.regexp_extract(t, us, 3), F.regexp_extract(t, us, 1), F.regexp_extract(t, us, 2)))
        .when(t.rlike(ymd),
              iso(F.regexp_extract(t, ymd, 1), F.regexp_extract(t, ymd, 2), F.regexp_extract(t, ymd, 3)))
        .when(t.rlike(dmy) & (month_no > 0),
              iso(F.regexp_extract(t, dmy, 3), month_no.cast("string"), F.regexp_extract(t, dmy, 1)))
    )


def weekday_label(d: Column | str) -> Column:
    """Three-letter weekday label of a date: SUN MON TUE WED THR FRI SAT."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.dayofweek(_col(d)))


def format_record(keys: list[Column | str], values: list[Column | str],
                  field_sep: str = ",", kv_sep: str = "\t") -> Column:
    """``k1,k2<TAB>v1,v2`` with unquoted fields; NULLs print as empty fields.

    Doubles print in Java's shortest round-trip form, e.g. ``4.0``.
    """
    def joined(cols: list[Column | str]) -> Column:
        return F.concat_ws(field_sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])

    return F.concat(joined(keys), F.lit(kv_sep), joined(values))
