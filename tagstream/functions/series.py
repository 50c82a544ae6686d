"""Series kinds, decided from the series name alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default name pattern of typed series: i and d are numeric, s is text.
DEFAULT_PATTERN = r"pu136mod-n(?<type>[ids])-[0-9]+"
NUMERIC = "numeric"
STRING = "string"


def series_type(name: Column, pattern: str = DEFAULT_PATTERN) -> Column:
    """``numeric``, ``string`` or null from the first match of ``pattern`` in the name.

    The pattern's first capture group holds the kind letter. The search is
    unanchored and case-sensitive, and the value is never looked at.
    """
    kinds = F.create_map(*(F.lit(x) for x in ("i", NUMERIC, "d", NUMERIC, "s", STRING)))
    return F.try_element_at(kinds, F.regexp_extract(name, pattern, 1))
