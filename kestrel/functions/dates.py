"""Date parsing that turns anything unexpected into null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy_midnight(col: Column) -> Column:
    """'M/D/YYYY' text as the midnight starting that day (timestamp without zone).

    Text of another shape, or a day that does not exist ('2/30/2021'), is null.
    """
    day = F.call_function("try_to_date", col, F.lit("M/d/yyyy"))
    return F.when(col.rlike(MDY_SHAPE), day).cast("timestamp_ntz")


def utc_date(col: Column) -> Column:
    """Calendar day in UTC of a timestamp, whatever time zone the session uses."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def month_name(col: Column) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(col, "yyyy-MM")
