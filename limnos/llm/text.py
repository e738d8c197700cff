"""Column helpers shared by the text operators."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; NULL becomes empty.

    ``lower`` also folds accented letters, so it serves only texts that are
    pure ASCII (as many bytes as characters), where it is much faster.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def return_memory() -> None:
    """Give memory that is no longer used back to the operating system.

    A Python worker serves one stage after the other, and small objects leave
    gaps that it would otherwise keep for ever. Where the C library has no call
    for this, nothing happens.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
