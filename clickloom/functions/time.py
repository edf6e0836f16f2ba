"""Event-time arithmetic on epoch milliseconds.

Windows are computed directly on ``bigint`` milliseconds rather than through
``F.window``: the results are independent of the session time zone, need no
``Expand`` node for tumbling windows, and match half-open, epoch-aligned
``[start, end)`` windows exactly, including negative times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC ``timestamp``; null when out of range."""
    return F.timestamp_micros(F.try_multiply(_col(c), F.lit(1000)))


def ts_to_ms(c: Column | str) -> Column:
    """A ``timestamp`` to epoch milliseconds, floored."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(1000)).cast("bigint")


def ts_to_us(c: Column | str) -> Column:
    """A ``timestamp`` to epoch microseconds."""
    return F.unix_micros(_col(c))


def window_start_ms(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts_ms``."""
    t = _col(ts_ms)
    return F.try_subtract(t, F.pmod(t, F.lit(size_ms).cast("bigint")))


def window_start_us(ts_us: Column | str, size_us: int) -> Column:
    """The same on microseconds (used for wall-clock ``timestamp`` columns)."""
    t = _col(ts_us)
    return F.try_subtract(t, F.pmod(t, F.lit(size_us).cast("bigint")))


def sliding_starts_ms(ts_ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every ``size_ms`` window sliding by ``slide_ms`` that holds ``ts_ms``.

    Starts are multiples of ``slide_ms`` since the epoch; ``size_ms`` must be
    a multiple of ``slide_ms``, so each time falls in ``size_ms / slide_ms``
    windows.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start_ms(ts_ms, slide_ms)
    k = size_ms // slide_ms
    return F.array(
        *[F.try_subtract(last, F.lit(i * slide_ms).cast("bigint")) for i in range(k - 1, -1, -1)]
    )


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of session zone."""
    days = F.floor(_col(ts_ms) / F.lit(DAY)).cast("int")
    return F.date_from_unix_date(days)
