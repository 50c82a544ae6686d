"""Reading series values as numbers, with Java's double-literal rules.

Values are text. A value counts as a number when, after trimming the
characters up to U+0020 from both ends, it is a Java double literal:
a signed decimal or scientific number with an optional d/D/f/F suffix,
NaN, Infinity, or a hexadecimal significand with a binary ``p`` exponent.
Spark's cast accepts more (``inf``, ``nan``, bare hex without exponent is
rejected by both), so a regex guard comes first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_HEX = r"0[xX](?:[0-9a-fA-F]++\.?+|[0-9a-fA-F]*+\.[0-9a-fA-F]++)[pP][+-]?+\d++"
DOUBLE_LITERAL_PATTERN = r"\A[+-]?+(?:NaN|Infinity|(?:" + _DECIMAL + "|" + _HEX + r")[fFdD]?+)\z"
_TRIM_PATTERN = r"\A[\x00-\x20]++|[\x00-\x20]++\z"


def java_trim(text: Column) -> Column:
    """Remove the characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def is_double_literal(text: Column) -> Column:
    """True when the trimmed text is a Java double literal."""
    return F.coalesce(java_trim(text).rlike(DOUBLE_LITERAL_PATTERN), F.lit(False))


def parse_double(text: Column) -> Column:
    """The value as a double, or null when it is not a Java double literal."""
    trimmed = java_trim(text)
    return F.when(trimmed.rlike(DOUBLE_LITERAL_PATTERN), trimmed.try_cast("double"))


def double_text(x: Column) -> Column:
    """A double printed in Java's form: 10.0, 1.0E7, 1.0E-4, NaN."""
    return x.cast("string")
