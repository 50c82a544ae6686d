"""The partitioned archive: write, read back, prune, compact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tagstream import sinks, sources
from tagstream.plans import archive


def test_write_read_back_prunes_and_appends(spark, odd, scratch):
    src = sources.read_archive(spark, os.path.join(odd, "tag_archive.parquet"))
    out = f"{scratch}/archive"
    sinks.write_archive(src, out)
    back = sinks.read_back_archive(spark, out)
    assert dict(back.dtypes)["step_date"] == "string"
    assert sorted(back.collect()) == sorted(src.collect())
    day = back.where(F.col("step_date") == "2024-03-01")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(step_date" in plan and "(step_date" in plan
    assert day.count() == src.where(F.col("step_date") == "2024-03-01").count()
    sinks.write_archive(src.limit(10), out)
    assert sinks.read_back_archive(spark, out).count() == src.count() + 10


def test_compaction_keeps_distinct_rows(spark, odd, scratch):
    got = archive.archive_dedupe_compaction(spark, odd, f"{scratch}/compacted")
    src = sources.read_archive(spark, os.path.join(odd, "tag_archive.parquet"))
    assert sorted(got.collect()) == sorted(src.distinct().collect())
    for f in got.inputFiles():
        assert "/step_year=" in f and "/step_date=" in f


def test_date_range_is_half_open_on_step(spark, odd):
    got = archive.archive_date_range(spark, odd, "2024-02-26T00:00:00Z", "2024-03-01T00:00:00Z")
    src = sources.read_archive(spark, os.path.join(odd, "tag_archive.parquet"))
    want = src.where((F.col("step") >= "2024-02-26 00:00:00") & (F.col("step") < "2024-03-01 00:00:00"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_archive_catalog_table_appends(spark, odd, scratch):
    src = sources.read_archive(spark, os.path.join(odd, "tag_archive.parquet")).limit(500)
    name = "archive_" + os.path.basename(scratch).replace("-", "_")
    sinks.write_archive_table(src, name, f"{scratch}/table")
    sinks.write_archive_table(src, name, f"{scratch}/table")
    assert spark.table(name).count() == 1000
    assert spark.table(name).where("step_date = '2024-03-01'").count() == 2 * src.where("step_date = '2024-03-01'").count()
    spark.sql(f"DROP TABLE {name}")
