"""Text normalization for name matching, and user agent parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Spark has no Unicode normalization function, but it bundles the ICU library, which does.
_UNICODE_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(column: str) -> Column:
    """Normalize to NFC, lowercase, and collapse and trim whitespace."""
    # ASCII text is already in NFC, so most rows skip the slow reflection call.
    has_non_ascii = octet_length(column) > length(column)
    nfc_expr = java_method(lit(_UNICODE_NORMALIZER), lit("compose"), column, lit(False))
    normalized = when(has_non_ascii, nfc_expr).otherwise(col(column))
    # This collation applies Unicode case mapping regardless of the system locale.
    lowercased = collate(lower(collate(normalized, "UNICODE")), "UTF8_BINARY")
    return trim(regexp_replace(lowercased, r"\p{IsWhite_Space}+", " "))


def parse_user_agent(column: str) -> dict[str, Column]:
    """Extract `device` and `system` from a user agent like `Name/5.0 (Phone; Some OS 7_5)`; null if missing."""
    patterns = {"device": r"^[^(]*\(([^;)]*)", "system": r"^[^(]*\([^;)]*;([^;)0-9]*)"}
    return {
        name: nullif(trim(regexp_extract(column, pattern, 1)), lit(""))
        for name, pattern in patterns.items()
    }
