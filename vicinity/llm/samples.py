"""Which rows models learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = 1 << 30


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def drawn(column: str, wanted: int, every: int) -> Column:
    """Whether a row is among about ``wanted`` of ``every`` rows, or all if there are fewer.

    The value of ``column`` decides, so a task that runs again draws the same rows.
    """
    place = F.pmod(F.xxhash64(column), F.lit(_PARTS))
    if every <= wanted:
        return F.lit(True)
    return place < int(_PARTS * wanted / every)
