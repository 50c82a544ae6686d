"""Queries compared with the reference SQL kept beside them, run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from tagstream.plans import archive, rollups, serving

TABLES = ["tag_messages", "tag_archive", "line_batches", "served_points"]

CASES = [
    ("apply_retention", serving.apply_retention, serving.RETENTION_SQL),
    ("serving_latest_value", serving.serving_latest_value, serving.LATEST_VALUE_SQL),
    ("serving_cardinality_daily", serving.serving_cardinality_daily, serving.CARDINALITY_DAILY_SQL),
    ("export_point_lines", rollups.export_point_lines, rollups.POINT_LINES_SQL),
    ("export_point_lines_legacy", rollups.export_point_lines_legacy, rollups.POINT_LINES_LEGACY_SQL),
    ("batch_lines", rollups.batch_lines, rollups.BATCH_LINES_SQL),
    ("archive_date_range", archive.archive_date_range, archive.DATE_RANGE_SQL),
    ("archive_partition_stats", archive.archive_partition_stats, archive.PARTITION_STATS_SQL),
    ("archive_backfill_raw_lines", archive.archive_backfill_raw_lines, archive.RAW_LINES_SQL),
    ("series_inventory", archive.series_inventory, archive.SERIES_INVENTORY_SQL),
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.sql(sql).df()


def normal(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].copy()
    for c in columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]").astype(str)
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is None else v for v in r)
            for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b or (str(a) == str(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, name, query, sql):
    path = os.path.join(data_dir, folder)
    got = query(spark, path).toPandas()
    want = duck(path, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    g, w = normal(got, cols), normal(want, cols)
    assert len(g) == len(w)
    for rg, rw in zip(g, w):
        assert all(same(x, y) for x, y in zip(rg, rw)), (rg, rw)
