"""Column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """A-Z in lower case; letters beyond ASCII stay as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def document_key() -> Column:
    """A document's identity: its id and a hash of its text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("document")
