"""UTC time expressions that do not depend on the session time zone.

Spark's `year()`, `date_format()` and friends follow `spark.sql.session.timeZone`.
The pipeline's dates are UTC by definition, so the helpers here derive them from
epoch microseconds instead, which keeps results identical under any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import NULL_PARTITION

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date-time: date, 'T', time, optional fraction of up to six digits and an
# optional offset ('Z' or +hh:mm / -hh:mm).  Text without an offset is UTC.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"
_NORMALISED_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (null stays null)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_date_parts(ts: Column | str) -> tuple[Column, Column, Column]:
    """Integer UTC year, month and day of month of an instant."""
    d = utc_date(ts)
    return (
        F.year(d).cast("int"),
        F.month(d).cast("int"),
        F.dayofmonth(d).cast("int"),
    )


def utc_truncate(ts: Column | str, unit_micros: int) -> Column:
    """Instant truncated down to a whole multiple of `unit_micros` since the epoch."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour_start(ts: Column | str) -> Column:
    return utc_truncate(ts, MICROS_PER_HOUR)


def utc_slot(ts: Column | str, minutes: int) -> Column:
    """Index of the `minutes`-wide UTC slot holding the instant."""
    return floor_div(F.unix_micros(_col(ts)), minutes * MICROS_PER_MINUTE)


def iso_utc_text(ts: Column | str) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.ffffff+00:00', always with six fraction digits."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.when(
        micros.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d+00:00",
            utc_date(ts).cast("string"),
            floor_div(of_day, MICROS_PER_HOUR),
            F.pmod(floor_div(of_day, MICROS_PER_MINUTE), F.lit(60)),
            F.pmod(floor_div(of_day, MICROS_PER_SECOND), F.lit(60)),
            F.pmod(of_day, F.lit(MICROS_PER_SECOND)),
        ),
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text into an instant; anything else (junk, month 13, '') is null."""
    t = _col(text)
    base = F.regexp_extract(t, ISO_DATETIME, 1)
    fraction = F.regexp_extract(t, ISO_DATETIME, 2)
    offset = F.regexp_extract(t, ISO_DATETIME, 3)
    normalised = F.concat(
        base,
        F.lit("."),
        F.rpad(fraction, 6, "0"),
        F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset),
    )
    return F.when(
        t.rlike(ISO_DATETIME),
        F.try_to_timestamp(normalised, F.lit(_NORMALISED_PATTERN)),
    )


def _part(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(NULL_PARTITION)))


def year_path(year: Column | str) -> Column:
    """'year=Y/' (unpadded), the null partition when the year is null."""
    return F.concat(_part("year", _col(year)), F.lit("/"))


def month_path(year: Column | str, month: Column | str) -> Column:
    """'year=Y/month=M/' (unpadded)."""
    return F.concat(_part("year", _col(year)), F.lit("/"), _part("month", _col(month)), F.lit("/"))


def day_path(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """'year=Y/month=M/day=D/' (unpadded), Hive's null folder for null parts."""
    return F.concat(
        _part("year", _col(year)),
        F.lit("/"),
        _part("month", _col(month)),
        F.lit("/"),
        _part("day", _col(day)),
        F.lit("/"),
    )


def utc_day_path(ts: Column | str) -> Column:
    """Day folder of an instant's UTC date; the null partition for a null instant."""
    y, m, d = utc_date_parts(ts)
    return day_path(y, m, d)
