"""Dates and clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.functions import try_cast


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def race_start(date: Column | str, time: Column | str) -> Column:
    """Start instant of a race: its date plus its HH:MM clock read as UTC."""
    text = F.concat_ws(" ", F.date_format(_col(date), "yyyy-MM-dd"), _col(time))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd H:mm"))


def shift_clock(time: Column | str, hours: int = 1) -> Column:
    """HH:MM clock moved by whole hours, wrapping at midnight, date unchanged."""
    t = _col(time)
    hh = try_cast(F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 1), "int")
    mm = F.regexp_extract(t, r"^(\d{1,2}):(\d{2})$", 2)
    shifted = F.lpad(F.pmod(hh + hours, F.lit(24)).cast("string"), 2, "0")
    return F.when(hh.isNotNull(), F.concat(shifted, F.lit(":"), mm)).otherwise(t)


def ordinal_date(text: Column | str) -> Column:
    """Date of a text such as '21st August 2021'; null when it does not parse."""
    t = F.regexp_replace(F.trim(_col(text)), r"^(\d{1,2})(st|nd|rd|th)\b", "$1")
    return F.coalesce(F.try_to_date(t, "d MMMM yyyy"),
                      F.try_to_date(t, "d MMM yyyy"))


def weekday_monday0(date: Column | str) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(date))


def day_number(date: Column | str) -> Column:
    """Days since 1970-01-01, for day-based range frames."""
    return F.unix_date(_col(date))
