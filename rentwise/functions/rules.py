"""Column rules shared by every model: lenient number reading, text cleaning and dates.

All rules are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them needs Python on the executors.
Each rule is a plain function from Column to Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent.  No thousands separators, percent
# or currency signs, type suffixes, NaN or Infinity.
DECIMAL_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

# Every character Python's str.strip() treats as white space (tabs, line breaks, no-break spaces, ...),
# derived from the Unicode database rather than listed by hand.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
_WHITESPACE_RUN = r"(?U)\s+"

# English month names, January first, used in release file names and labels.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# Three-letter month names as the rental releases spell them (September is 'Sept').
RELEASE_MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul",
                               "Aug", "Sept", "Oct", "Nov", "Dec"]
# Three-letter English month names accepted in 'MMM yyyy' date text.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul",
                       "Aug", "Sep", "Oct", "Nov", "Dec"]


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces (SQL ``TRIM``)."""
    return F.trim(_text(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, line breaks, no-break spaces)."""
    return F.trim(_text(c), F.lit(WHITESPACE_CHARS))


def collapse_whitespace(c: Column | str, sep: str = "_") -> Column:
    """Replace each run of Unicode white space with ``sep``."""
    return F.regexp_replace(_text(c), _WHITESPACE_RUN, sep)


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` is exactly a decimal number (see :data:`DECIMAL_NUMBER`)."""
    return c.rlike(rf"^{DECIMAL_NUMBER}\z")


def number_rule(c: Column | str, strip=strip_spaces) -> Column:
    """Read text as a double: a decimal number with optional surrounding spaces, else NULL.

    'NaN', 'Infinity', '1,234', '3.5%', '..' and '' are NULL; numeric input is
    taken as it is, with NaN turned into NULL.
    """
    t = strip(c)
    value = F.when(is_decimal_text(t), t.try_cast("double"))
    return F.nanvl(value, F.lit(None).cast("double"))


def integer_rule(c: Column | str, to: str = "bigint", strip=strip_spaces) -> Column:
    """Read text as a whole number, rounding half away from zero ('2019.0' is 2019, '2020.5' is 2021).

    Anything that is not a decimal number is NULL, as is a value out of range.
    """
    t = strip(c)
    first_place = F.regexp_replace(t, r"(\.[0-9])[0-9]*\z", "$1")  # the only one that decides; a cast would round twice
    exact = first_place.try_cast("decimal(38,10)")
    return F.when(is_decimal_text(t), F.round(exact, 0).try_cast(to))


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round a double half away from zero by scaling: ``round(x * 10^p) / 10^p``."""
    scale = float(10 ** places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def guarded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``places``, only when the denominator is above 0."""
    return F.when(denominator > 0, round_half_away(numerator / denominator, places))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def month_name(d: Column) -> Column:
    """Full English month name of a date, e.g. 'September'."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))


def date_text_value(text: Column, strip=strip_whitespace) -> Column:
    """Read date text in one of the fixed forms, else NULL.

    Forms: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy-MM (first of that month) and
    'MMM yyyy' with an English three-letter month in title case.  The text
    must name a real calendar date; any time part is dropped.  Bare numbers
    are never dates.
    """
    t = strip(text)
    months = "|".join(MONTH_ABBREVIATIONS)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.substring(t, 1, 3))
    named_month = F.format_string("%s-%02d-01", F.substring(t, 5, 4), month_no.cast("int"))
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
              F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(t.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .when(t.rlike(rf"^({months}) \d{{4}}$"), F.try_to_date(named_month, "yyyy-MM-dd"))
    )


def lenient_date(c: Column | str) -> Column:
    """A date column as it is, or date text read by :func:`date_text_value`."""
    return date_text_value(_text(c), strip=strip_spaces)


def last_segment(path: Column | str) -> Column:
    """The last '/'-separated segment of a path (the file name)."""
    return F.substring_index(_text(path), "/", -1)
