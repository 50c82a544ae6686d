"""The serving table kept by day, for loads that write only the days they change.

``<path>/points/load=<id>/step_date=<day>`` holds a day's points as one load wrote them. Each row
of ``<path>/versions`` names the load to read for every day, and the last version counts. A load
writes the folders of changed days first and its version last, as a single small file, so readers
see a load whole or not at all. One load may run at a time; one that is repeated after a failure
starts over. Folders that the last version doesn't name are left for the store's own expiry.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.functions.time import utc_date_text
from tagstream.session import written
from tagstream.sinks import SERVED_BY_DAY, write_served

VERSION = "version int, days array<struct<step_date:string,load:string,points:bigint>>"
LOAD_REPORT = "step_date string, points_before long, expired long, added long, changed long, points_after long, action string"


class DayTable:
    """A serving table by day at ``path``; see the module for its layout."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @classmethod
    def create(cls, points: DataFrame, path: str) -> DayTable:
        """A new table with all ``points``, as its first load."""
        table = cls(points.sparkSession, path)
        table._publish(1, table._write(points))
        return table

    def version(self) -> tuple[int, dict[str, Row]]:
        """The last version's number, and where each of its days lies; 0 and nothing for a table without versions."""
        try:
            versions = self.spark.read.schema(VERSION).parquet(f"{self.path}/versions")
        except AnalysisException:
            return 0, {}
        last = versions.orderBy(F.desc("version")).first()
        return (last.version, {d.step_date: d for d in last.days}) if last else (0, {})

    def read(self, days: set[str] | None = None) -> DataFrame:
        """The points of the last version with their ``step_date``, of the given days only if there are any."""
        held = self.version()[1]
        folders = [f"{self.path}/points/load={d.load}/step_date={d.step_date}" for d in held.values() if days is None or d.step_date in days]
        if not folders:
            return self.spark.createDataFrame([], SERVED_BY_DAY)
        found = self.spark.read.schema(SERVED_BY_DAY).option("basePath", f"{self.path}/points").parquet(*folders)
        return found.select(*SERVED_BY_DAY.names)

    def merge(self, updates: DataFrame | None = None, oldest: Column | None = None) -> DataFrame:
        """Replace or add the points in ``updates``, one per name and step, and drop points before ``oldest``.

        Days that neither touches are not read, and days that lie wholly before ``oldest`` are dropped
        unread. Returns per day what changed, as :data:`LOAD_REPORT`; days without points before and
        after have no row. A merge that changes nothing writes nothing.
        """
        number, held = self.version()
        first_day = "" if oldest is None else self.spark.range(1).select(utc_date_text(oldest)).first()[0] or ""
        lasts = F.lit(True) if not first_day else F.col("step") >= oldest
        touched = {first_day} & held.keys()
        columns = [*schemas.SERVED_COLUMNS, "step_date"]
        updates = self.spark.createDataFrame([], SERVED_BY_DAY) if updates is None else updates.withColumn("step_date", utc_date_text(F.col("step")))
        updates = written(updates.where(lasts).select(*columns), "updates")
        touched |= {r.step_date for r in updates.select("step_date").distinct().collect()}

        point, none = F.struct("value", "event_time"), F.lit(None).cast("struct<value:string,event_time:timestamp>")
        both = self.read(touched).select("name", "step", "step_date", point.alias("old"), none.alias("new"))
        both = both.union(updates.select("name", "step", "step_date", none, point))
        both = both.groupBy("name", "step", "step_date").agg(F.max("old").alias("old"), F.max("new").alias("new"))
        was, fed = F.col("old").isNotNull(), F.col("new").isNotNull()
        counts = both.groupBy("step_date").agg(
            F.count_if(was).alias("before"),
            F.count_if(was & ~lasts).alias("expired"),
            F.count_if(~was & lasts).alias("added"),
            F.count_if(was & fed & lasts & (F.col("old") != F.col("new"))).alias("changed"),
            F.count_if(lasts).alias("after"),
        )
        report = {d: (day.points, 0, 0, 0, day.points) if d >= first_day else (day.points, day.points, 0, 0, 0) for d, day in held.items()}
        report |= {r.step_date: tuple(r)[1:] for r in counts.collect()}
        rewritten = {d for d, (_, *changes, after) in report.items() if after and any(changes)}
        removed = {d for d, (*_, after) in report.items() if not after}
        if rewritten or removed:
            kept = {d: day for d, day in held.items() if d not in rewritten | removed}
            merged = both.where(F.col("step_date").isin(rewritten) & lasts).select("step", "name", F.coalesce("new", "old").alias("p"))
            new = self._write(merged.select("step", "name", "p.*")) if rewritten else {}
            self._publish(number + 1, kept | new)
        action = lambda d: "removed" if d in removed else "rewritten" if d in rewritten else "kept"
        return self.spark.createDataFrame([(d, *counts, action(d)) for d, counts in sorted(report.items())], LOAD_REPORT)

    def _write(self, points: DataFrame) -> dict[str, Row]:
        """Write points as a load of their own, and return where its days lie."""
        load = uuid.uuid4().hex
        folder = f"{self.path}/points/load={load}"
        write_served(points, folder)
        counts = self.spark.read.schema(SERVED_BY_DAY).parquet(folder).groupBy("step_date").agg(F.count("*").alias("points"))
        return {r.step_date: Row(step_date=r.step_date, load=load, points=r.points) for r in counts.collect()}

    def _publish(self, version: int, days: dict[str, Row]) -> None:
        one = self.spark.createDataFrame([(version, list(days.values()))], VERSION)
        one.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
