"""Dropping repeated rows of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_records(records: DataFrame, *cols: str, key: str = "ecg_id") -> DataFrame:
    """One row per ``key`` with the given columns.

    Repeated rows of an export are identical copies in every column, so the
    distinct rows of the selected columns are exactly one row per key.
    ``distinct`` is a hash aggregate with a map-side partial step: copies
    collapse inside each input partition before the shuffle, so even a key
    repeated in a third of all rows reaches the exchange as one row per
    partition.  (``dropDuplicates`` on the key would sort text columns, and a
    repartition on the key first would send every copy of a hot key to one
    task.)  Only the needed columns are selected before the shuffle.
    """
    wanted = [key] + [c for c in cols if c != key]
    return records.select(*wanted).distinct()
