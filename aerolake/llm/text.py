"""Column expressions for document processing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    regexp_count,
    translate,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def prose_weight(text: Column | str) -> Column:
    """Return a quality weight in (0, 1]: 1 for plain prose, halved for every 5% of digits and symbols."""
    symbol_count = regexp_count(null_to_empty(text), lit(r"[^\p{L}\p{M}\s.,;:!?'\-]"))
    return F.pow(0.5, symbol_count / greatest(length(text), lit(1)) / 0.05)


def in_fold(doc_id: Column | str, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. Returns false for a null id."""
    id_bytes = (
        (col(doc_id) if isinstance(doc_id, str) else doc_id)
        .cast("string")
        .cast("binary")
    )
    return (crc32(id_bytes) % n_folds).eqNullSafe(fold)
