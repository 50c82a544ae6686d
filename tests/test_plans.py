"""Physical plans: no row-at-a-time Python, no gathering into one partition,
and time-range filters reaching the Parquet scan."""

from __future__ import annotations

import inspect
import os

import pytest

from tagstream.plans import archive, rollups, serving, topic

# Queries that write their result when called are tested in test_jobs, test_archive and test_lines.
WRITERS = {
    "archive_dedupe_compaction", "write_archive", "rejected_readings", "upsert_points", "serving_load_job",
    "serving_partition_layout", "rollup_backfill_merge", "publish_payloads", "rollup_publish_job",
    "rollup_publish_legacy", "late_correction_job", "rebuild_serving_job", "load_lines", "serving_day_load_job",
    "archive_replay_job", "recover_rejects_job",
}
# The top-k report ranks its k rows in one partition on purpose.
GATHERS_K_ROWS = {"hot_series_report"}


def lazy_queries():
    for module in (topic, rollups, archive, serving):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                yield name, fn


@pytest.mark.parametrize("name,fn", list(lazy_queries()), ids=[n for n, _ in lazy_queries()])
def test_plan_stays_in_the_jvm(spark, data_dir, name, fn):
    df = fn(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} evaluates Python: {node}"
    if name not in GATHERS_K_ROWS:
        lines = plan.split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only a global aggregate's partial rows, one per task, may meet in one partition.
                assert "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1], (
                    f"{name} gathers rows into one partition"
                )


def test_ranges_push_filters_to_the_scan(spark, data_dir, scratch):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    folder = os.path.join(data_dir, "sf0.001")
    plan = archive.archive_date_range(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(step_date,2024-02-26)" in plan and "GreaterThanOrEqual(step," in plan
    plan = serving.apply_retention(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(step," in plan
    serving.serving_partition_layout(spark, folder, f"{scratch}/days")
    plan = serving.apply_retention(spark, folder, by_day=f"{scratch}/days")._jdf.queryExecution().executedPlan().toString()
    assert "step_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_projections_prune_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = topic.type_mix_daily(spark, folder)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "headers" not in scan and "key" not in scan.split("[", 1)[1].split("]")[0]
