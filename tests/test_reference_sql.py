"""Queries whose result plain SQL can state are compared with that SQL run by DuckDB."""

import os

import duckdb
import pandas as pd
import pytest

from ovenlytics.plans import jobs

CASES = {
    "load_audit": jobs.LOAD_AUDIT_SQL,
    "scan_order_table": jobs.SCAN_ORDER_TABLE_SQL,
    "normalize_digits": jobs.NORMALIZE_DIGITS_SQL,
    "sheet_ingest": jobs.SHEET_INGEST_SQL,
    "merge_line_changes": jobs.MERGE_LINE_CHANGES_SQL,
}


def _rows(df, columns):
    df = df.copy()
    for c in columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return sorted(tuple("" if v is None else str(v) for v in row) for row in df[columns].itertuples(index=False))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    want = con.execute(CASES[name]).fetchdf()
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert _rows(got, list(got.columns)) == _rows(want, list(want.columns))
