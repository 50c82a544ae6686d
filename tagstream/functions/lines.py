"""Line-protocol text: encoding points as lines and parsing lines back.

A line reads ``<measurement>,name=<N> event_time=<E>,tag_value="<V>" <S>``:
N is the series name with a backslash before each comma, equals sign and
space; V is the value, always quoted; E and S are epoch nanoseconds of
``event_time`` and ``step``, floored to whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MEASUREMENT = "tags"


def escape_name(name: Column) -> Column:
    """The name with a backslash before each comma, equals sign and space."""
    return F.regexp_replace(name, r"([,= ])", r"\\$1")


def escape_value(value: Column, legacy_escape: bool = False) -> Column:
    """Escape a field value.

    The correct order doubles backslashes first and then escapes quotes,
    so ``a"b`` becomes ``a\\"b`` read as ``a"b``. ``legacy_escape`` keeps the
    opposite order of the legacy publisher, where ``a"b`` becomes ``a\\\\"b``
    and the line no longer parses. Newlines are never escaped.
    """
    if legacy_escape:
        return _double_backslashes(_escape_quotes(value))
    return _escape_quotes(_double_backslashes(value))


def _double_backslashes(c: Column) -> Column:
    return F.replace(c, F.lit("\\"), F.lit("\\\\"))


def _escape_quotes(c: Column) -> Column:
    return F.replace(c, F.lit('"'), F.lit('\\"'))


def epoch_nanos_text(ts: Column) -> Column:
    """Epoch nanoseconds of a timestamp floored to milliseconds, as plain digits.

    Decimal arithmetic keeps instants beyond 2262 exact, where a 64-bit
    integer of nanoseconds overflows.
    """
    return (F.unix_millis(ts).cast("decimal(20,0)") * F.lit(1000000).cast("decimal(7,0)")).cast("string")


def point_line(
    name: Column,
    value: Column,
    step: Column,
    event_time: Column,
    measurement: str = DEFAULT_MEASUREMENT,
    legacy_escape: bool = False,
) -> Column:
    """The line-protocol line of one point."""
    return F.concat(
        F.lit(measurement + ",name="),
        escape_name(name),
        F.lit(" event_time="),
        epoch_nanos_text(event_time),
        F.lit(',tag_value="'),
        escape_value(value, legacy_escape),
        F.lit('" '),
        epoch_nanos_text(step),
    )


# Parsing. A valid line is matched in one left-to-right pass: in the name,
# a backslash before comma, equals or space escapes it and any other
# backslash is literal; in the value, \\ and \" are escapes, other
# backslashes are literal and newlines belong to the value.
_NAME = r"(?:[^,= \n\\]++|\\[,= ]|\\(?![,= ]))*+"
_VALUE = r'(?:[^"\\]++|\\[\\"]|\\(?![\\"]))*+'


# Epoch nanoseconds of up to 21 digits after leading zeros; a line with a time beyond is not valid.
_NANOS = r"-?+0*\d{1,21}+(?!\d)"


def line_pattern(measurement: str = DEFAULT_MEASUREMENT) -> str:
    """Java regex of one valid line; groups: name, event time, value, step."""
    return (
        r"\Q" + measurement + r",name=\E(" + _NAME + r") event_time=(" + _NANOS + r"),tag_value=\"(" + _VALUE + r")\" (" + _NANOS + r")"
    )


def payload_line_split_pattern(measurement: str = DEFAULT_MEASUREMENT) -> str:
    """Successive lines of a payload: group 1 is the whole line, group 2 the
    line when it is valid. A valid line may span newlines inside its value;
    an invalid one runs to the next newline."""
    return r"\G(?!\z)((" + line_pattern(measurement) + r")(?=\n|\z)|[^\n]*+)(?:\n|\z)"


def unescape_name(escaped: Column) -> Column:
    """Undo :func:`escape_name`."""
    return F.regexp_replace(escaped, r"\\([,= ])", "$1")


def unescape_value(escaped: Column) -> Column:
    """Read a field value: ``\\\\`` is a backslash, ``\\"`` a quote, other backslashes literal."""
    return F.regexp_replace(escaped, r'\\([\\"])', "$1")


def nanos_to_timestamp(digits: Column) -> Column:
    """Timestamp of an epoch-nanosecond integer text, floored to microseconds."""
    micros = F.floor(digits.try_cast("decimal(38,0)") / F.lit(1000))
    return F.timestamp_micros(micros.try_cast("bigint"))
