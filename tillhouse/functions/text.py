"""Unicode-aware string cleaning. Spark's ``trim`` strips only spaces, and its case conversion is locale-dependent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    length,
    lit,
    lower,
    octet_length,
    when,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODE_POINTS))
_WHITE_SPACE_SQL = (
    "'"
    + "".join(f"\\u{code_point:04x}" for code_point in WHITE_SPACE_CODE_POINTS)
    + "'"
)


def trim_white_space_sql(column: str) -> str:
    """Return SQL that trims leading and trailing whitespace from a column."""
    return f"btrim({column}, {_WHITE_SPACE_SQL})"


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def convert_case_sql(function: str, column: str) -> str:
    """Return SQL that applies 'lower' or 'upper' regardless of locale. ASCII uses Spark's locale-independent fast path."""
    unicode_expr = f"{function}({column} COLLATE UNICODE) COLLATE UTF8_BINARY"
    return f"if(octet_length({column}) = length({column}), {function}({column}), {unicode_expr})"


def to_lower(text: Column | str) -> Column:
    """Convert to lowercase regardless of locale. ASCII uses Spark's locale-independent fast path."""
    unicode_expr = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return when(octet_length(text) == length(text), lower(text)).otherwise(unicode_expr)


def has_text(text: Column) -> Column:
    """Return whether the string contains a non-whitespace character, or false for null."""
    return coalesce(trim_white_space(text) != "", lit(False))


def quoted(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
