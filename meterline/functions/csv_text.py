"""Strict parsing of single CSV lines.

`from_csv` silently repairs stray and unclosed quotes, and casts accept `1e3` or padded numbers.
Ingestion has to distinguish malformed lines from valid ones, so these expressions accept only the
exact formats.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# Any well-formed field. Possessive quantifiers keep matching linear and avoid stack overflows.
ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Month-day pairs that are valid in every year, and leap years, which also allow February 29.
_DAY_OF_YEAR = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31"
)
_LEAP_YEAR = "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"

# The only accepted format for each value type. A matching string can always be cast.
IDENTIFIER = r"[0-9]{1,18}"
INTEGER = rf"-?{IDENTIFIER}"
DECIMAL = rf"{INTEGER}(?:\.[0-9]++)?"
DATE = rf"(?!0000)(?:[0-9]{{4}}-(?:{_DAY_OF_YEAR})|(?:{_LEAP_YEAR})-02-29)"
DATE_TIME = rf"{DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def field_pattern(pattern: str) -> str:
    """Build a regex for an optionally quoted field that is empty or matches `pattern`."""
    return f'(?:{pattern}|"(?:{pattern})?")?'


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_fields(line: Column, patterns: Sequence[str]) -> Column:
    """Check that the line has exactly these fields, ignoring one trailing carriage return."""
    return line.rlike(rf"\A{','.join(patterns)}\r?\z")


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line, keeping quotes. Return null unless it has exactly `num_fields` valid fields."""
    terminated = concat(strip_carriage_return(line), lit(","))
    fields = regexp_extract_all(terminated, lit(f"({ANY_FIELD}),"))
    return when(has_fields(line, [ANY_FIELD] * num_fields), fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field, returning null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null unless it fully matches `pattern`."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
