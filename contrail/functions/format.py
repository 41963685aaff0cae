"""Formatting expressions computed exactly in integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units in base 1024, smallest first.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def int_div(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant, exact at any magnitude.

    Subtracting the remainder leaves an exact multiple, whose decimal quotient
    is exact too (plain ``/`` would go through a double).
    """
    whole = (a - F.pmod(a, F.lit(b))).cast("decimal(38,0)")
    return (whole / F.lit(b).cast("decimal(38,0)")).cast("long")


def size_label(total: Column) -> Column:
    """'<value> <unit>' in base-1024 units with two decimals rounded half up.

    The unit is the largest one not above the value (B below 1024). Rounding
    is done on integers -- (200 * total + d) div (2 * d) hundredths for
    divisor d -- so no binary fraction can tip a half.
    """
    t = total.cast("long")
    expr = None
    for i in range(len(SIZE_UNITS) - 1, -1, -1):
        d = 1024 ** i
        hundredths = int_div(t * F.lit(200) + F.lit(d), 2 * d)
        text = F.format_string("%d.%02d %s", int_div(hundredths, 100),
                               F.pmod(hundredths, F.lit(100)), F.lit(SIZE_UNITS[i]))
        cond = t >= F.lit(d) if i > 0 else F.lit(True)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr
