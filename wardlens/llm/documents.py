"""Shared helpers for operators on document rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, xxhash64


def document_fingerprint() -> Column:
    """Return a document key that tolerates null or duplicate ``doc_id``. Rows with the same ID and text share a key."""
    return struct(col("doc_id"), xxhash64("text").alias("digest"))
