"""Display texts of the dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_count_text(c: Column | str) -> Column:
    """An integer with '.' between groups of three digits (21799 -> '21.799');
    a null count shows '0'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.format_number(F.coalesce(col, F.lit(0)).cast("long"), 0), ",", ".")


def one_decimal_text(c: Column | str) -> Column:
    """A number with one decimal and '.' as decimal point; halves round away
    from zero.  Null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    # format_string renders null as text, so nulls are kept out of it.
    return F.when(col.isNotNull(), F.format_string("%.1f", F.round(col.cast("double"), 1)))


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` with one decimal and a '%' sign; null when the
    whole is zero or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    share = F.try_divide(F.lit(100.0) * p.cast("double"), w.cast("double"))
    return F.concat(one_decimal_text(share), F.lit("%"))
