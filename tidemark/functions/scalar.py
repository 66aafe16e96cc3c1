"""Scalar conversions used by the page-view and bid jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text for the sex code of a page view: 1 is male, any other code female.
MALE = "男"
FEMALE = "女"

# Fixed display offset of the local clock: eight hours, no zone rules.
LOCAL_OFFSET_MS = 8 * 3600 * 1000

SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"
MILLI_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sex_text(code: Column | str) -> Column:
    """1 → 男, any other non-NULL integer → 女, NULL stays NULL."""
    code = _col(code)
    return F.when(code == 1, F.lit(MALE)).when(code.isNotNull(), F.lit(FEMALE))


def shift_millis(ts: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Add a fixed number of milliseconds to a timestamp (UTC to local)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(offset_ms * 1000))


def epoch_millis_at_offset(
    text: Column | str, offset_ms: int = LOCAL_OFFSET_MS, fmt: str = SECOND_TEXT
) -> Column:
    """Epoch milliseconds of a wall-clock text read at a fixed UTC offset.

    The text is parsed on the UTC clock (session zone UTC) and the offset is
    subtracted: +08:00 wall time is eight hours ahead of UTC.
    """
    return F.unix_millis(F.to_timestamp(_col(text), fmt)) - F.lit(offset_ms)


def local_text(
    ts: Column | str, offset_ms: int = LOCAL_OFFSET_MS, fmt: str = SECOND_TEXT
) -> Column:
    """Format a timestamp as wall-clock text at a fixed offset.

    Formatting with whole seconds cuts the fraction off rather than rounding.
    """
    return F.date_format(shift_millis(ts, offset_ms), fmt)


def strip_fraction(text: Column | str) -> Column:
    """Cut time text just before its last '.'; text without one is kept."""
    return F.regexp_replace(_col(text), r"\.[^.]*\z", "")


def upper_text(text: Column | str) -> Column:
    """Full Unicode upper case ('straße' → 'STRASSE'), the same in every locale."""
    return F.collate(F.upper(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def bounds_text(ts: Column | str) -> Column:
    """Window bound as 'yyyy-MM-dd HH:mm:ss' text without a fraction."""
    return F.date_format(_col(ts), SECOND_TEXT)
