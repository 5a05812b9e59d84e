"""Every job with reference SQL returns what the SQL states, on the smallest tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from geopulse.plans import district_reports, publish, queries, reference_sql, restatements
from geopulse.streaming import updates

JOBS = {**{n: getattr(district_reports, n) for n in ("district_precision_report", "weekly_district_family_series")},
        "late_arrival_weekly": restatements.late_arrival_weekly,
        **{n: getattr(queries, n) for n in dir(queries) if not n.startswith("_")},
        **{n: getattr(publish, n) for n in ("publish_summary_csv",)},
        **{n: getattr(updates, n) for n in dir(updates) if n.startswith("stream_")}}


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(pdf, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for _, r in pdf.iterrows()), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    def connect(folder):
        con = duckdb.connect()
        for t in ("event_records", "event_updates", "district_bounds", "index_runs"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
        return con

    return connect


@pytest.mark.parametrize("name", sorted(reference_sql.SQL_BY_JOB))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, duck, data_root, name, folder):
    path = os.path.join(data_root, folder)
    got = JOBS[name](spark, path)
    want = duck(path).execute(reference_sql.SQL_BY_JOB[name]).df()
    cols = list(got.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in want.columns]
    want.columns = cols
    assert _rows(got.toPandas(), cols) == _rows(want, cols)
