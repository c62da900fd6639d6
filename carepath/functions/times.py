"""Column expressions over times without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def micros(time: Column) -> Column:
    """Microseconds since 1970 on the clock itself, whatever the session's time zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60
    return (F.unix_date(time.cast("date")).cast("long") * DAY_MICROS + seconds.cast("long") * 1_000_000
            + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long"))
