"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def is_in_utc_dates(timestamp_col: str, dates: Sequence[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC dates.

    The range predicate uses the raw column so it can be pushed down and the scan can skip files.
    """
    start = calendar.timegm(min(dates).timetuple())
    end = calendar.timegm(max(dates).timetuple()) + SECONDS_PER_DAY
    in_range = f"{timestamp_col} >= timestamp_seconds({start}) AND {timestamp_col} < timestamp_seconds({end})"
    return F.expr(in_range) & to_utc_date(timestamp_col).isin(*dates)
