"""Time expressions on epoch milliseconds and dates, independent of the session time zone.

Calendar parts are derived in UTC by arithmetic on the epoch value, so a job
gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_seconds(ts_ms: Column) -> Column:
    """Whole seconds since the epoch (floor)."""
    return F.floor(ts_ms / 1000).cast("bigint")


def epoch_ms_to_timestamp(ts_ms: Column) -> Column:
    """Epoch milliseconds to a whole-second TIMESTAMP (the fraction is dropped)."""
    return F.timestamp_seconds(epoch_ms_seconds(ts_ms))


def epoch_ms_date(ts_ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ts_ms / MS_PER_DAY).cast("int"))


def epoch_ms_hour(ts_ms: Column) -> Column:
    """Hour of day (0-23) in UTC."""
    return F.pmod(F.floor(ts_ms / 3_600_000), F.lit(24)).cast("int")


def epoch_ms_text(ts_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of the whole second, in UTC."""
    secs = epoch_ms_seconds(ts_ms)
    sod = F.pmod(secs, F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        epoch_ms_date(ts_ms).cast("string"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def season(month: Column) -> Column:
    """Meteorological season of a month number: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, else Autumn."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .when(month.isNotNull(), "Autumn")
    )


def weekend_flag(date: Column) -> Column:
    """'Yes' on Saturday and Sunday, 'No' otherwise."""
    return F.when(F.weekday(date) >= 5, "Yes").when(date.isNotNull(), "No")


def calendar_columns(date: Column) -> dict[str, Column]:
    """Year, month, English month name, day of year, season and weekend of a DATE."""
    month = F.month(date)
    return {
        "year": F.year(date),
        "month": month,
        "month_name": F.date_format(date, "MMMM"),
        "day_of_year": F.dayofyear(date),
        "season": season(month),
        "weekend": weekend_flag(date),
    }
