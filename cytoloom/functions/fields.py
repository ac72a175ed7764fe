"""Clean and parse the raw text fields of a sheet. Each function takes a column name.

Trimming a character set and matching a regex are several times more expensive than reading the field.
Almost all fields need neither, so a fast path checks the first and last characters and skips both when possible.
"""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Unicode whitespace and the separators U+001C to U+001F, escaped for use in a SQL string literal.
_WHITESPACE_CHARS = "".join(
    f"\\u{code_point:04x}" for code_point in range(0x3001) if chr(code_point).isspace()
)


def clean_text(name: str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    is_clean = f"{name} >= '!' AND {name} < '~' AND contains('{digits}{ascii_letters}', substr({name}, -1))"
    return expr(
        f"CASE WHEN {is_clean} THEN {name} WHEN {_trim_sql(name)} != '' THEN {_trim_sql(name)} END"
    )


def is_blank(name: str) -> Column:
    """Return whether the field is null, empty or whitespace-only."""
    return expr(f"{name} IS NULL OR {_trim_sql(name)} = ''")


def parse_integer(name: str) -> Column:
    """Parse the trimmed field (an optional sign and ASCII digits) as a bigint. Return null if invalid or out of range.

    The cast validates the inner characters and the range, but would ignore leading and trailing control characters.
    """
    is_clean = (
        f"{name} >= '0' AND {name} < ':' AND contains('{digits}', substr({name}, -1))"
    )
    is_padded = (
        f"{name} RLIKE '^[{_WHITESPACE_CHARS}]*+[+-]?[0-9]++[{_WHITESPACE_CHARS}]*+$'"
    )
    return expr(
        f"try_cast(CASE WHEN {is_clean} THEN {name} WHEN {is_padded} THEN {_trim_sql(name)} END AS BIGINT)"
    )


def _trim_sql(name: str) -> str:
    return f"btrim({name}, '{_WHITESPACE_CHARS}')"
