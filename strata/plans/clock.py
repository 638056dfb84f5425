"""The reporting clock.

Operators never read the wall clock directly: every use of "now" is an
``as_of`` argument, so a rerun of a report reproduces it and tests can pin it.
``None`` means the current time.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = re.compile(r"(Z|[+-]\d{2}:?\d{2})$")


def utc_text(as_of) -> str | None:
    """ISO text of ``as_of`` with an explicit UTC offset (naive values are UTC)."""
    if as_of is None:
        return None
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return as_of.astimezone(dt.timezone.utc).isoformat()
    if isinstance(as_of, dt.date):
        return f"{as_of.isoformat()}T00:00:00+00:00"
    text = str(as_of).strip()
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return text if _ZONE.search(text) else text + "+00:00"
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc).isoformat()


def as_timestamp(as_of=None) -> Column:
    """A timestamp literal for ``as_of``, independent of the session time zone."""
    text = utc_text(as_of)
    if text is None:
        return F.current_timestamp()
    return F.lit(text).cast("timestamp")


def as_date(as_of=None) -> Column:
    """The UTC calendar date of ``as_of``."""
    text = utc_text(as_of)
    if text is None:
        return F.current_date()
    return F.lit(dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).date())


def as_datetime(as_of=None) -> dt.datetime:
    """``as_of`` as an aware UTC ``datetime`` (now when ``None``)."""
    text = utc_text(as_of)
    if text is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
