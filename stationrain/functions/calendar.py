"""Calendar columns derived from station-local dates.

Times are station-local wall-clock values (``TIMESTAMP_NTZ``) and are never
shifted between zones, so the calendar day of a reading is its local day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(time: Column) -> Column:
    """The local calendar day of a timestamp or of a ``YYYY-MM-DDTHH:MM`` string."""
    return time.try_cast("timestamp_ntz").cast("date")


def month_name(date: Column) -> Column:
    """Full English month name, e.g. ``February``."""
    return F.date_format(date, "MMMM")


def season_of(month: Column) -> Column:
    """Indian season of a month number: Dec-Feb Winter, Mar-May Summer,
    Jun-Sep Monsoon, Oct-Nov Post-Monsoon."""
    return (F.when(month.isNull(), F.lit(None).cast("string"))
            .when(month.isin(12, 1, 2), "Winter")
            .when(month.isin(3, 4, 5), "Summer")
            .when(month.isin(6, 7, 8, 9), "Monsoon")
            .otherwise("Post-Monsoon"))


def date_features(date: Column) -> dict[str, Column]:
    """Date parts used as model features (``day`` is informative only)."""
    return {
        "year": F.year(date),
        "month_num": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_year": F.dayofyear(date),
    }
