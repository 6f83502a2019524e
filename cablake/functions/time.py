"""Time buckets and timestamp parsing for zoneless trip times.

Trip times carry no zone (``timestamp_ntz``). Spark's ``date_trunc`` returns a
zoned timestamp and so depends on the session zone, which would move or drop
local times around daylight-saving changes. These helpers rebuild the bucket
from its fields instead, which is exact for any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First instant of the month, as ``timestamp_ntz``."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def hour_start(c: Column | str) -> Column:
    """Start of the hour, as ``timestamp_ntz``."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def truncate_time(unit: str, c: Column | str) -> Column:
    """Floor a zoneless timestamp to ``month`` or ``hour``."""
    unit = unit.lower()
    if unit == "month":
        return month_start(c)
    if unit == "hour":
        return hour_start(c)
    if unit == "day":
        return F.to_timestamp_ntz(F.to_date(_col(c)).cast("string"))
    raise ValueError(f"unsupported unit {unit!r}")


def format_seconds(c: Column | str) -> Column:
    """A zoneless timestamp as ``yyyy-MM-dd HH:mm:ss`` text, whatever the session zone.

    ``date_format`` would go through the session zone and could move a wall
    time that falls in a daylight-saving gap; the plain cast does not.
    """
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def to_date(c: Column | str) -> Column:
    """The calendar date of a zoneless timestamp."""
    return F.to_date(_col(c))


def parse_timestamp(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; NULL when the text is not one.

    The shape is checked by pattern and the calendar by a safe cast, so a bad
    value such as ``2020-02-30 00:00:00`` yields NULL instead of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))
