"""RFC 4180 decoding of message payloads as built-in Spark expressions.

A payload holds many ``step,name,value`` records. ``from_csv`` handles one
record only and is lenient about quotes, so the grammar is expressed as Java
regular expressions run by ``regexp_extract_all`` / ``rlike`` inside the JVM.
All quantifiers are possessive, so matching is linear and never backtracks
into a stack overflow on payloads of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field (doubled quotes inside, optional spaces or tabs
# after the closing quote) or an unquoted field that does not start with a quote.
FIELD = r'(?:"(?:[^"]++|"")*+"[ \t]*+|(?!")[^,\r\n]*+)'
RECORD = FIELD + r"(?:," + FIELD + r")*+"
BREAK = r"(?:\r\n|\r|\n)"

# The whole payload is a sequence of records; anything else voids it.
PAYLOAD_PATTERN = r"\A" + RECORD + r"(?:" + BREAK + RECORD + r")*+\z"
# Successive records; a final line break adds no record.
RECORD_SPLIT_PATTERN = r"\G(?!\z)(" + RECORD + r")(?:\r\n|\r|\n|\z)"
# Successive fields of one record: each starts at the record start or right
# after a comma, so no empty field is invented after the last one.
FIELD_SPLIT_PATTERN = r"\G(?:\A|(?<=,))(" + FIELD + r")(?:,|\z)"
# An ISO-8601 instant with seconds, 0-9 fraction digits and a Z (upper-cased).
INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?Z\z"


def payload_is_csv(payload: Column) -> Column:
    """True when the payload parses as CSV without a quote error."""
    return payload.rlike(PAYLOAD_PATTERN)


def split_records(payload: Column) -> Column:
    """Array of the payload's raw record texts, in order."""
    return F.regexp_extract_all(payload, F.lit(RECORD_SPLIT_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """Array of the record's raw field texts, still quoted, in one pass. Without quotes, every comma ends a field."""
    quoted = F.regexp_extract_all(record, F.lit(FIELD_SPLIT_PATTERN), 1)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def unquote(raw_field: Column) -> Column:
    """Remove the outer quotes of a quoted field and undouble inner quotes."""
    inner = F.regexp_extract(raw_field, r'\A"((?:[^"]|"")*+)"[ \t]*+\z', 1)
    return F.when(raw_field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
        raw_field
    )


def parse_instant(text: Column) -> Column:
    """UTC timestamp of an ISO instant ending in Z, any letter case; else null.

    The regex guard rejects bare dates, zoneless times and offsets that a
    plain cast would accept; the cast then rejects impossible dates.
    Sub-microsecond digits are truncated.
    """
    upper = F.upper(text)
    return F.when(upper.rlike(INSTANT_PATTERN), upper.try_cast("timestamp"))
