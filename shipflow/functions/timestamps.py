"""Strict reading of 'yyyy-MM-dd HH:mm:ss' time text as wall-clock values.

A value parses only when it is exactly four year digits, two digits for every
other part, a real calendar date and a real time of day, with nothing before or
after.  Parsed values are read as plain wall-clock times: no time zone or
daylight-saving shift, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipflow.functions.text import _col

# As a pattern for the whole text; "$" would also match before a final line break.
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _parts(c: Column):
    date = F.try_to_date(c.substr(1, 10), "yyyy-MM-dd")
    hour = c.substr(12, 2).try_cast("int")
    minute = c.substr(15, 2).try_cast("int")
    second = c.substr(18, 2).try_cast("int")
    valid = (
        c.rlike(rf"\A{TIMESTAMP_PATTERN}\z")
        & date.isNotNull()
        & (hour < 24) & (minute < 60) & (second < 60)
    )
    return valid, date, hour, minute, second


def text_date(c) -> Column:
    """The calendar date written in strict time text; NULL when it does not parse."""
    valid, date, _, _, _ = _parts(_col(c))
    return F.when(valid, date)


def wallclock_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the written wall-clock time, as if UTC.

    NULL when the text does not parse.  Differences of two values are exact
    wall-clock durations.
    """
    valid, date, hour, minute, second = _parts(_col(c))
    seconds = (
        F.unix_date(date).cast("long") * 86400
        + hour.cast("long") * 3600 + minute * 60 + second
    )
    return F.when(valid, seconds)


def seconds_to_text(secs) -> Column:
    """Inverse of ``wallclock_seconds``: 'yyyy-MM-dd HH:mm:ss' text, no time zone involved."""
    secs = _col(secs)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    rest = F.pmod(secs, F.lit(86400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                    two(F.floor(rest / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(rest, F.lit(3600)) / 60)), F.lit(":"),
                    two(F.pmod(rest, F.lit(60))))


def text_instant(c) -> Column:
    """``wallclock_seconds`` that also reads 'yyyy/MM/dd HH:mm', strictly."""
    c = _col(c)
    short = c.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z")
    return wallclock_seconds(F.when(short, F.concat(F.translate(c, "/", "-"), F.lit(":00"))).otherwise(c))
