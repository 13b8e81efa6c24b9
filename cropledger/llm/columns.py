"""Column expressions shared by the text operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, make_valid_utf8


def sanitize_text(column: str) -> Column:
    """Convert to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_sort_keys() -> list[Column]:
    """Return struct fields that sort documents by ``doc_id`` (nulls last), then ``text_hash``."""
    return [isnull("doc_id").alias("has_no_id"), col("doc_id"), col("text_hash")]


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Spark's casts to string and back preserve bytes."""
    return concat_ws("", parts.cast("array<string>")).cast("binary")
