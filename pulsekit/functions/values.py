"""Small value rules used across the cohort jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes of the recording export and their display names.
SEX_NAMES = {0: "Male", 1: "Female"}
UNKNOWN_SEX = "Unknown"


def usable(c: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def greater(c: Column | str, threshold: float) -> Column:
    """``c > threshold`` where null and NaN count as false.  Spark orders NaN
    above every number, so a bare comparison would call NaN large."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(usable(col) & (col > F.lit(threshold)), F.lit(False))


def sex_name(c: Column | str, names: dict[int, str] | None = None) -> Column:
    """The display name of a sex code; null for codes without a name."""
    col = F.col(c) if isinstance(c, str) else c
    names = names or SEX_NAMES
    expr = None
    for code, name in names.items():
        expr = (F.when(col == F.lit(code), F.lit(name)) if expr is None
                else expr.when(col == F.lit(code), F.lit(name)))
    return expr


def sex_group(c: Column | str, names: dict[int, str] | None = None) -> Column:
    """Like :func:`sex_name`, with ``Unknown`` for codes without a name."""
    return F.coalesce(sex_name(c, names), F.lit(UNKNOWN_SEX))


def mean_or_null(c: Column | str) -> Column:
    """Mean over usable (not null, not NaN) values; null when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(F.when(usable(col), col))
