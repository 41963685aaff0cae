"""Column expressions for flight records.

Three missing-delay policies exist and give different means:

* ``skip``      -- a missing delay is left out of sum and count;
* ``completed`` -- only completed flights count (not cancelled, not diverted,
  both delays present);
* ``zero``      -- a missing delay counts as 0.0, so cancelled flights look
  punctual.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_completed(cancelled: str = "cancelled", diverted: str = "diverted",
                 dep_delay: str = "dep_delay", arr_delay: str = "arr_delay") -> Column:
    """True for a flight that was neither cancelled nor diverted and has both delays."""
    def flag_off(name: str) -> Column:
        return F.col(name).cast("double") == 0
    return (flag_off(cancelled) & flag_off(diverted)
            & F.col(dep_delay).isNotNull() & F.col(arr_delay).isNotNull())


def zero_if_null(name: str) -> Column:
    """The zero policy: a missing delay counts as 0.0."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def day_half(crs_dep_time: str = "crs_dep_time", cutoff: int = 1200) -> Column:
    """'am' before the cutoff, 'pm' after it, null at exactly the cutoff."""
    t = F.col(crs_dep_time)
    return F.when(t < cutoff, F.lit("am")).when(t > cutoff, F.lit("pm"))


def clean_code(name: str) -> Column:
    """Airport code with surrounding white space removed and upper-cased."""
    return F.upper(F.trim(F.col(name)))


def iso_weekday(date_col: str) -> Column:
    """Day of week of a date with Monday = 1 and Sunday = 7."""
    return (F.weekday(F.col(date_col)) + 1).cast("int")


def clock_minutes(name: str) -> Column:
    """Minutes since midnight of a clock time written hhmm."""
    t = F.col(name).cast("long")
    return F.floor(t / 100) * 60 + t % 100
