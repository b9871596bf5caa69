"""Column expressions for trimming text and parsing headers, numbers and labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.schema import HIGH_INCOME

# Code points with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
_WHITESPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODES))

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# A double has 15 significant digits and an int32 up to 10, so just below one, digits 11-15 are 9s.
_DOUBLE_DIGITS = 15
_NEAR_INTEGER_PATTERN = r"\A[^1-9]*+[0-9]{10}9{5}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: trimming a character set is slow, and most text begins and ends with visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def normalize_header(header: Column | str) -> Column:
    """Split a CSV header into lowercase names, replacing hyphens and spaces with underscores."""
    # The ASCII fast path avoids loading the Unicode case tables, which takes seconds per executor.
    is_ascii = F.octet_length(header) == F.length(header)
    ascii_lowered = F.translate(header, ascii_uppercase, ascii_lowercase)
    lowered = F.when(is_ascii, ascii_lowered).otherwise(F.lower(header))
    return F.split(F.translate(lowered, "- ", "__"), ",")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring padding. Return null if invalid."""
    # Skip the slow regex match when the text is already an integer in canonical form.
    number = text.try_cast("int")
    is_canonical = number.cast("string") == F.trim(text)
    return F.when(is_canonical, number).otherwise(
        _spelled_as(text, _INTEGER_PATTERN).try_cast("int")
    )


def truncate_decimal(text: Column) -> Column:
    """Parse a decimal number, ignoring padding, and truncate it toward zero.

    Invalid input and 32-bit overflow yield null. The regex rejects values that a plain cast would
    accept, such as `12d`, `0x1p3` and `NaN`.
    """
    number = _spelled_as(text, _DECIMAL_PATTERN).try_cast("double")
    # The cast can only round up to the next integer if the input exceeds double precision.
    is_long = F.octet_length(text) > _DOUBLE_DIGITS
    digits = F.replace(text, F.lit("."))
    was_rounded_up = (
        is_long & digits.rlike(_NEAR_INTEGER_PATTERN) & (number == F.rint(number))
    )
    return (
        F.when(was_rounded_up, number - F.signum(number))
        .otherwise(number)
        .try_cast("int")
    )


def parse_income_label(text: Column) -> Column:
    """Return 1 for the high-income label, ignoring padding and dots; otherwise 0, even for null."""
    return F.replace(strip(text), F.lit(".")).eqNullSafe(HIGH_INCOME).cast("int")


def _spelled_as(text: Column, pattern: str) -> Column:
    """Return the stripped text if it fully matches `pattern`, otherwise an empty string."""
    padding = r"\p{IsWhite_Space}*+"
    return F.regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1)
