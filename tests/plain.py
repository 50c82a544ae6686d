"""Plain-Python versions of the decoding and line rules, written from the
format descriptions and used only to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import re

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_INSTANT = re.compile(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?Z")


def parse_payload(text: str):
    """Records (lists of fields) of an RFC 4180 payload, or None on a quote error."""
    n = len(text)
    records = []
    i = 0
    if n == 0:
        return records
    while True:
        fields = []
        while True:
            if i < n and text[i] == '"':
                j = i + 1
                buf = []
                while True:
                    if j >= n:
                        return None
                    c = text[j]
                    if c == '"':
                        if j + 1 < n and text[j + 1] == '"':
                            buf.append('"')
                            j += 2
                            continue
                        j += 1
                        break
                    buf.append(c)
                    j += 1
                while j < n and text[j] in " \t":
                    j += 1
                if j < n and text[j] not in ",\r\n":
                    return None
                fields.append("".join(buf))
                i = j
            else:
                j = i
                while j < n and text[j] not in ",\r\n":
                    j += 1
                fields.append(text[i:j])
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        records.append(fields)
        if i >= n:
            break
        if text[i] == "\r":
            i += 1
            if i < n and text[i] == "\n":
                i += 1
        else:
            i += 1
        if i >= n:
            break
    return records


def parse_instant(text: str):
    m = _INSTANT.fullmatch(text.upper())
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int((frac or "").ljust(6, "0")[:6] or 0)
    return base + dt.timedelta(microseconds=micros)


def decode_message(value: bytes | None):
    """(readings, rejects) of one payload: readings are (pos, step, name,
    value), rejects are (pos, reason)."""
    if value is None:
        return [], [(None, "null_payload")]
    text = value.decode("utf-8", errors="replace")
    records = parse_payload(text)
    if records is None:
        return [], [(None, "bad_csv")]
    readings, rejects = [], []
    for pos, fields in enumerate(records):
        if len(fields) < 3:
            rejects.append((pos, "too_few_fields"))
            continue
        step = parse_instant(fields[0])
        if step is None:
            rejects.append((pos, "bad_timestamp"))
            continue
        readings.append((pos, step, fields[1], fields[2]))
    return readings, rejects


_DOUBLE = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?\d+)[fFdD]?)"
)


def java_double(text: str):
    """The value of a Java double literal after Java's trim, else None."""
    t = text.strip("".join(chr(c) for c in range(0x21)))
    if not _DOUBLE.fullmatch(t):
        return None
    body = t.rstrip("fFdD") if not t.endswith(("NaN", "Infinity")) else t
    if "x" in body.lower():
        sign = -1.0 if body.startswith("-") else 1.0
        return sign * float.fromhex(body.lstrip("+-"))
    return float(body.replace("Infinity", "inf"))


def nanos(ts: dt.datetime) -> int:
    delta = ts - EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return (micros // 1000) * 1_000_000


def escape_name(name: str) -> str:
    return re.sub(r"([,= ])", r"\\\1", name)


def escape_value(value: str, legacy: bool = False) -> str:
    if legacy:
        return value.replace('"', '\\"').replace("\\", "\\\\")
    return value.replace("\\", "\\\\").replace('"', '\\"')


def point_line(name, value, step, event_time, legacy=False) -> str:
    return (
        f"tags,name={escape_name(name)} event_time={nanos(event_time)},"
        f'tag_value="{escape_value(value, legacy)}" {nanos(step)}'
    )


def parse_line_payload(text: str):
    """(pos, name, value, event_ns, step_ns) of each valid line of a payload,
    and the number of non-empty lines skipped."""
    out, skipped, pos, i, n = [], 0, 0, 0, len(text)
    head = "tags,name="
    while i < n:
        start = i
        parsed = None
        if text.startswith(head, i):
            j = i + len(head)
            name = []
            ok = True
            while j < n and text[j] not in ",= \n":
                if text[j] == "\\" and j + 1 < n and text[j + 1] in ",= ":
                    name.append(text[j + 1])
                    j += 2
                else:
                    name.append(text[j])
                    j += 1
            m = re.compile(r" event_time=(-?\d+),tag_value=\"").match(text, j)
            if m:
                j = m.end()
                e_ns = int(m.group(1))
                val = []
                closed = False
                while j < n:
                    c = text[j]
                    if c == "\\" and j + 1 < n and text[j + 1] in '\\"':
                        val.append(text[j + 1])
                        j += 2
                    elif c == '"':
                        closed = True
                        j += 1
                        break
                    else:
                        val.append(c)
                        j += 1
                if closed:
                    m2 = re.compile(r" (-?\d+)(?=\n|\Z)").match(text, j)
                    if m2:
                        parsed = ("".join(name), "".join(val), e_ns, int(m2.group(1)))
                        j = m2.end()
            if not ok:
                parsed = None
        if parsed is not None:
            out.append((pos, *parsed))
            pos += 1
            i = j + 1
            continue
        k = text.find("\n", start)
        k = n if k < 0 else k
        if k > start:
            skipped += 1
            pos += 1
        i = k + 1
    return out, skipped
