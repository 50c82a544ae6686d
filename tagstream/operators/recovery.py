"""Recovery of rejected readings that can be read without guessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import csv

# A date and time with a zone: "-" or "/" in the date, "T" or a space before the time (upper-cased).
READABLE = r"\A(\d{4})(?:-(\d\d)-|/(\d\d)/)(\d\d)[T ](\d\d)(:\d\d:\d\d(?:\.\d{1,9})?)(Z|[+-]\d\d:\d\d)\z"


def readable_instant(text: Column) -> Column:
    """UTC timestamp of a date and time with a zone, in more forms than :func:`csv.parse_instant` takes.

    24:00:00 is the next day's midnight. Null for bare dates, times without a zone, and dates,
    times or offsets that don't exist. Sub-microsecond digits are truncated.
    """
    upper = F.upper(text)
    part = lambda group: F.regexp_extract(upper, READABLE, group)
    at_24 = part(5) == "24"
    hour = F.when(at_24, F.lit("00")).otherwise(part(5))
    iso = F.concat(part(1), F.lit("-"), part(2), part(3), F.lit("-"), part(4), F.lit("T"), hour, part(6), part(7)).try_cast("timestamp")
    midnight = part(6).rlike(r"\A:00:00(?:\.0+)?\z")
    day_later = F.timestamp_micros(F.unix_micros(iso) + F.lit(86_400_000_000))
    return F.when(upper.rlike(READABLE), F.when(~at_24, iso).when(midnight, day_later))


def recovered_readings(rejects: DataFrame) -> DataFrame:
    """Readings that decoding rejects although they can be read.

    ``rejects`` are those of :func:`ingest.rejected_readings` with their ``event_time``, so that only what was
    rejected is parsed again. Of a payload voided by a quote error (``bad_csv``), the records before the first
    such error are taken; of others (``bad_timestamp``), those whose step has a readable form. Returns
    ``(partition, offset, pos, reason, step, name, value, event_time)``.
    """
    of_payload = F.transform(csv.split_records(F.col("raw")), lambda r, i: F.struct(i.alias("pos"), r.alias("raw")))
    records = F.when(F.col("reason") == "bad_timestamp", F.array(F.struct("pos", "raw"))).when(F.col("reason") == "bad_csv", of_payload)
    fields = F.transform(records, lambda x: F.struct(x["pos"].alias("pos"), csv.split_fields(x["raw"]).alias("f")))
    texts = F.transform(
        F.filter(fields, lambda x: F.size(x["f"]) >= 3),
        lambda x: F.struct(x["pos"].alias("pos"), *(csv.unquote(F.get(x["f"], F.lit(i))).alias(f"f{i}") for i in range(3))),
    )
    read = F.transform(
        texts,
        lambda x: F.struct(
            x["pos"].alias("pos"), F.coalesce(csv.parse_instant(x["f0"]), readable_instant(x["f0"])).alias("step"),
            x["f1"].alias("name"), x["f2"].alias("value"),
        ),
    )
    found = F.explode(F.filter(read, lambda x: x["step"].isNotNull())).alias("r")
    rows = rejects.select("partition", "offset", "reason", "event_time", found)
    return rows.select("partition", "offset", "r.pos", "reason", "r.step", "r.name", "r.value", "event_time")
