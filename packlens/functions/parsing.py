"""Column expressions that parse raw feed text. Malformed input yields null instead of an error."""

import re
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from packlens.config import KEY_LENGTH, SENTINEL_KEY
from packlens.functions.measures import any_of

NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)? *+\z"
NUMBER_LIMIT = 1e9


class DateFormat(Enum):
    """Standard feed date formats. Each value is a regex that must match the start of the text."""

    YEAR_FIRST = r"\A(?!0000)\d{4}-\d\d?-\d\d?(?: |\z)"
    MONTH_FIRST = r"\A\d\d?-\d\d?-\d\d(?: |\z)"
    COMPACT = r"\A(?!0000)\d{8}(?: |\z)"


STANDARD_DATE_FORMATS = {
    "yyyy-MM-dd": DateFormat.YEAR_FIRST,
    "MM-dd-yy": DateFormat.MONTH_FIRST,
    "yyyyMMdd": DateFormat.COMPACT,
}
DATE_PATTERN = re.compile(r"(yyyy|yy|MM|dd)([-/._]?)(yyyy|yy|MM|dd)\2(yyyy|yy|MM|dd)")


@dataclass(frozen=True)
class CustomDateFormat:
    """A custom date format: a full-match regex (``value``) and its ISO replacement (``iso``)."""

    value: str
    iso: str


def date_form(pattern: str) -> DateFormat | CustomDateFormat:
    """Resolve a pattern such as ``dd/MM/yyyy`` to a date format.

    The pattern must contain a year, ``MM`` and ``dd`` in any order, optionally separated by one of
    ``-/._``. With a separator, months and days may have one digit. ``yy`` is interpreted as 20yy.
    """
    if pattern in STANDARD_DATE_FORMATS:
        return STANDARD_DATE_FORMATS[pattern]
    match = DATE_PATTERN.fullmatch(pattern)
    parts = match.group(1, 3, 4) if match else ()
    group_refs = {part[0]: f"${index}" for index, part in enumerate(parts, 1)}
    if len(group_refs) < 3:
        raise ValueError(
            f"unknown date form {pattern!r}; expected one such as dd/MM/yyyy"
        )
    year_patterns = {"yyyy": r"((?!0000)\d{4})", "yy": r"(\d\d)"}
    field_patterns = (
        year_patterns.get(part, r"(\d\d?)" if match[2] else r"(\d\d)") for part in parts
    )
    iso_template = ("20" if "yy" in parts else "") + "{y}-{M}-{d}".format(**group_refs)
    return CustomDateFormat(
        rf"(?s)\A{re.escape(match[2]).join(field_patterns)}(?: .*)?\z", iso_template
    )


def split_fields(line: Column, separator: str, num_fields: int | None = None) -> Column:
    """Split on a literal ``separator``, preserving empty fields. Quoting is not supported.

    If ``num_fields`` is set, any text after that many fields is returned as one last element. An
    empty separator treats the whole line as one field.
    """
    if not separator:
        return F.when(line.isNotNull(), F.array(line))
    return F.split(
        line, re.escape(separator), -1 if num_fields is None else num_fields + 1
    )


def field_count(fields: Column) -> Column:
    """Count the fields of a split line, returning 0 for null."""
    return F.coalesce(F.array_size(fields), F.lit(0))


def to_msisdn(text: Column) -> Column:
    """Return a phone number's last ten characters, or the sentinel key if null or too short."""
    suffix = F.when(
        F.length(text) >= KEY_LENGTH, F.substring(text, -KEY_LENGTH, KEY_LENGTH)
    )
    return F.coalesce(suffix, F.lit(SENTINEL_KEY))


def to_text(text: Column) -> Column:
    """Return the field unchanged."""
    return text


def to_key(text: Column) -> Column:
    """Return the key unchanged, or null if it is empty."""
    return F.when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse an ASCII decimal number with an absolute value below 10^9.

    A plain cast would also accept ``NaN``, ``Infinity``, hexadecimal text and ``1d``.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < NUMBER_LIMIT), value)


def to_counter(text: Column) -> Column:
    """Parse a usage counter. Null or empty becomes 0, since switches leave zero counters blank."""
    return F.when(text != "", to_number(text)).otherwise(0.0)


def to_denomination(text: Column) -> Column:
    """Parse a recharge amount, truncating toward zero to the price that identifies the product."""
    return to_number(text).cast("bigint")


def to_days(text: Column) -> Column:
    """Parse a number of days, truncating toward zero."""
    return to_number(text).cast("int")


def may_be_in_month(
    text: Column,
    date_format: DateFormat | CustomDateFormat,
    month: int,
    is_line: bool = False,
) -> Column:
    """Build a cheap prefilter for dates in ``month``, or for lines that contain such a date.

    It can produce false positives but no false negatives.
    """
    month_strings = sorted({str(month), f"{month:02d}"})
    if isinstance(date_format, CustomDateFormat):
        return text.contains(str(month))
    if date_format is DateFormat.YEAR_FIRST:
        return any_of(text.contains(f"-{month_str}-") for month_str in month_strings)
    if date_format is DateFormat.COMPACT:
        return text.contains(f"{month:02d}")
    if is_line:
        return text.contains(f"{month}-")
    return any_of(text.startswith(f"{month_str}-") for month_str in month_strings)


def parse_date(
    text: Column, date_format: DateFormat | CustomDateFormat = DateFormat.YEAR_FIRST
) -> Column:
    """Parse the text before the first space as a date in ``date_format``, or null if invalid."""
    if isinstance(date_format, CustomDateFormat):
        iso_text = F.regexp_replace(text, date_format.value, date_format.iso)
    elif date_format is DateFormat.MONTH_FIRST:
        year = F.substring(F.substring_index(text, " ", 1), -2, 2)
        iso_text = F.concat(
            F.lit("20"), year, F.lit("-"), F.substring_index(text, "-", 2)
        )
    elif date_format is DateFormat.COMPACT:
        iso_text = F.concat_ws(
            "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
        )
    else:
        iso_text = text
    return F.when(text.rlike(date_format.value), iso_text.try_cast("date"))
