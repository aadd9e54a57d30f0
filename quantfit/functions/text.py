"""Text rules for raw export fields, as native Spark column expressions.

Every function takes and returns a ``Column`` so the rules fuse into one
projection inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent, surrounding blanks allowed.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space, a trailing carriage return included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def quote_count(c: Column) -> Column:
    """Number of double-quote characters in a string."""
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def to_double(c: Column) -> Column:
    """Read a decimal number; empty or unparsable text gives null, never an error."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def strip_unit(c: Column) -> Column:
    """First white-space token with every '--' removed: '35.1 in' gives '35.1'."""
    token = F.regexp_extract(c, r"\S+", 0)
    return F.replace(token, F.lit("--"), F.lit(""))


def first_token(c: Column) -> Column:
    """First white-space token; an empty or blank field gives null. 'V6 Hybrid' gives 'V6'."""
    token = F.regexp_extract(c, r"\S+", 0)
    return F.when(token != "", token)


def lead_word(c: Column) -> Column:
    """Text before the first comma, ASCII space or semicolon, then without double quotes."""
    head = F.regexp_extract(c, r"^[^, ;]*", 0)
    return F.replace(head, F.lit('"'), F.lit(""))


def fill_unknown(c: Column, squash: bool = True) -> Column:
    """Delete ASCII spaces (when ``squash``) and mark an empty result as 'unknown'."""
    value = F.replace(c, F.lit(" "), F.lit("")) if squash else c
    return F.when(value == "", F.lit("unknown")).otherwise(value)


def recode(c: Column, mapping: dict[str, str]) -> Column:
    """Case-sensitive substring replacement, applied in the mapping's order."""
    for old, new in mapping.items():
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def month_part(c: Column) -> Column:
    """Second '-'-separated piece of a date text; null when there is no '-'."""
    return F.when(c.contains("-"), F.split_part(c, F.lit("-"), F.lit(2)))


# Deletion patterns of the listing preset, in the order the rules name them.
QUOTED_TEXT = r'"[^"]*"'
QUOTED_OPTION_LIST = r"\"\['.*\]\""
QUOTED_POWER = r'"\d+ hp @.*?RPM"'
QUOTED_TORQUE = r'"\d+ lb-ft @.*?RPM"'


def blank_pattern(c: Column, pattern: str) -> Column:
    """Delete every match of a regular expression; what remains is kept, never null."""
    return F.regexp_replace(c, pattern, "")


def csv_unquote(c: Column) -> Column:
    """Read a field as a CSV reader would: outer quotes removed and '""' made '"'."""
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.replace(F.substring(c, 2, F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(c)


def null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)
