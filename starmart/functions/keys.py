"""Date and key derivations of the conformed series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts) -> Column:
    """The calendar day of a timestamp; a time of day is dropped, never rounded."""
    return F.to_date(_c(ts))


def date_key(ts) -> Column:
    """Eight-character ``yyyyMMdd`` text key of a timestamp's calendar day."""
    return F.date_format(calendar_day(ts), "yyyyMMdd")


def date_parts(ts) -> dict[str, Column]:
    """Integer year, month and day of month of a timestamp's calendar day."""
    d = calendar_day(ts)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def region_key(region) -> Column:
    """``who_id``: the first three characters of the lower-cased region name."""
    return F.substring(F.lower(_c(region)), 1, 3)


def truncate_int(x) -> Column:
    """Truncate toward zero to an int (-33.9 gives -33, -0.9 gives 0); NaN gives null."""
    return _c(x).try_cast("int")


def location_key(country, lat, long) -> Column:
    """``pop_loc_id``: two characters of the country, then whole latitude and longitude.

    The key is lower-cased; any null part gives null.  Different places in the
    same whole-degree cell share it, as do (1, 23) and (12, 3).
    """
    return F.lower(F.concat(F.substring(_c(country), 1, 2),
                            truncate_int(lat), truncate_int(long)))


def hashed_key(*cols) -> Column:
    """A collision-free text key of a natural key: SHA-256 of its JSON form.

    Field names stay in the JSON, so a null field (which is omitted) cannot be
    confused with another value.
    """
    return F.sha2(F.to_json(F.struct(*[_c(c) for c in cols])), 256)


def month_label(ts) -> Column:
    """Two-character month label '01'..'12' with no year."""
    return F.date_format(calendar_day(ts), "MM")


def period_label(ts) -> Column:
    """``yyyy-MM`` month of a timestamp's calendar day."""
    return F.date_format(calendar_day(ts), "yyyy-MM")


def week_start(ts) -> Column:
    """The Monday of the week holding the calendar day (date arithmetic, no time zone)."""
    day = calendar_day(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
