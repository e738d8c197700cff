"""Strict text-to-number and text-to-time parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional point (or a point
# and digits), optional exponent. Anything else ('nan', 'inf', '12,5',
# '7.0.1', '<0.5', blanks) is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 instants as landed: date, 'T', time with optional fraction, and an
# optional trailing 'Z'. Text without a zone is read as UTC.
ISO_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]", "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(x) -> Column:
    """NaN and infinities become NULL."""
    x = _col(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_decimal(text) -> Column:
    """Trimmed text read as a finite double, else NULL."""
    t = F.trim(_col(text))
    return finite_or_null(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def parse_utc_instant(text) -> Column:
    """ISO-8601 text with an optional trailing 'Z', read as UTC; NULL if unreadable.

    The zone is parsed with the text, so the session's zone doesn't matter.
    """
    t = F.concat(F.regexp_replace(F.trim(_col(text)), "[Zz]$", ""), F.lit("Z"))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt + "XXX")) for fmt in ISO_FORMATS])


def bucket_start(ts, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``ts``, aligned to the epoch (UTC midnight)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)).cast("long") * F.lit(step))


def bucket_index(ts, seconds: int) -> Column:
    """Epoch-aligned bucket number of ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def bucket_index_start(index, seconds: int) -> Column:
    """Start time of bucket number ``index``."""
    return F.timestamp_micros(_col(index) * F.lit(seconds * 1_000_000))
