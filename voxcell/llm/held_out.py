"""Which documents models may learn from and which are held out to measure them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for about a fifth of all ids: those whose CRC-32, taken of the id as text, is divisible by 5."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
