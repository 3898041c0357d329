"""Clock and time-zone columns computed with Spark's own zone rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The zone and local time whose offset the synthetic job reports (local mean time era).
HISTORIC_ZONE = "America/Los_Angeles"
HISTORIC_LOCAL_TIME = "1883-11-10T00:00:00"


def _utc_wall(instant: dt.datetime) -> str:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def local_clock(instant: dt.datetime, zone: str) -> Column:
    """The instant's wall-clock time in ``zone`` as a ``timestamp_ntz`` literal."""
    utc = F.to_timestamp_ntz(F.lit(_utc_wall(instant)))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def clock_date(instant: dt.datetime, zone: str) -> Column:
    """The instant's local date in ``zone`` as text."""
    return F.date_format(local_clock(instant, zone), DATE_FORMAT)


def clock_time(instant: dt.datetime, zone: str) -> Column:
    """Local time as text; the fraction of a second is dropped, not rounded."""
    return F.date_format(local_clock(instant, zone), TIME_FORMAT)


def zone_offset_seconds(zone: str | Column, local_time: str | Column) -> Column:
    """Offset from UTC, in seconds, of ``zone`` at a local date-time.

    Full historical rules apply.  In a skipped hour the offset before the
    change is used; in a repeated hour, the earlier of the two offsets.
    """
    zone_c = F.lit(zone) if isinstance(zone, str) else zone
    local = F.to_timestamp_ntz(F.lit(local_time)) if isinstance(local_time, str) else local_time
    as_utc = F.convert_timezone(zone_c, F.lit("UTC"), local)
    return F.timestamp_diff("SECOND", as_utc, local).cast("int")


def offset_text(seconds: Column) -> Column:
    """``Z`` for 0, else ``+HH:MM`` with ``:SS`` appended when the seconds are not 0."""
    a = F.abs(seconds)
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    hm = F.format_string("%s%02d:%02d", sign, (a / 3600).cast("int"), ((a % 3600) / 60).cast("int"))
    ss = F.when(a % 60 != 0, F.format_string(":%02d", (a % 60).cast("int"))).otherwise(F.lit(""))
    return F.when(seconds == 0, F.lit("Z")).otherwise(F.concat(hm, ss))
