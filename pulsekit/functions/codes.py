"""Statement codes carried by a recording.

The export stores them as a single-quoted literal such as
``{'AB1': 100.0, 'CQ2': 0.0}``: code -> likelihood.  Codes are case-sensitive
and may contain punctuation (``LX/RX``, ``PQ(S)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is the quoted text directly followed by a colon.
CODE_KEY_PATTERN = r"'([^']+)'\s*:"


def statement_codes(c: Column | str) -> Column:
    """Distinct codes of an ``scp_codes`` text; an empty array for ``{}`` and
    null for a null text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_distinct(F.regexp_extract_all(col, F.lit(CODE_KEY_PATTERN), 1))


DUCKDB_CODE_KEYS = r"list_distinct(regexp_extract_all(scp_codes, '''([^'']+)''\s*:', 1))"
