"""Clean and parse the string fields of an aircraft state."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, substring, upper, when

# Unicode whitespace, plus the four ASCII separators that text tools also treat as whitespace.
_WHITESPACE = r"[\s\x1c-\x1f]"
_SURROUNDING_WHITESPACE = rf"(?U)\A{_WHITESPACE}+|(?<!{_WHITESPACE}){_WHITESPACE}++\z"


def strip_blanks(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``F.trim`` only removes ASCII spaces."""
    return regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def truncate_label(text: Column, width: int, if_null: str) -> Column:
    """Truncate a string to ``width`` code points for narrow report columns, using ``if_null`` for nulls."""
    return substring(coalesce(text, lit(if_null)), 1, width)


def operator_code(callsign: Column) -> Column:
    """Extract the three-letter operator code in uppercase, or null if no flight number follows it."""
    return when(callsign.rlike("^[A-Za-z]{3}[0-9]"), upper(substring(callsign, 1, 3)))
