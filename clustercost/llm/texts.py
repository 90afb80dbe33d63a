"""Column expressions for document text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(null_to_empty(text), r"\s{2,}|[\t-\r]", " "))


def sha256(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)
