"""Profiles, histograms, quantiles and ordered heads against brute-force pandas."""

from __future__ import annotations

import math
import os
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from flightdesk import jobs
from flightdesk.schema import FLIGHT_COLUMNS, NUMERIC_COLUMNS
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def _flights(scale):
    return pq.read_table(os.path.join(data_dir(scale), "flight_records.parquet")).to_pandas()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_and_null_counts(spark, scale):
    pdf = _flights(scale)
    profile = jobs.column_profile(spark, data_dir(scale)).collect()
    nulls = jobs.null_counts(spark, data_dir(scale)).collect()
    assert [r.column_name for r in profile] == FLIGHT_COLUMNS
    assert [r.column_name for r in nulls] == FLIGHT_COLUMNS
    for p, m in zip(profile, nulls):
        missing = int(pdf[p.column_name].isna().sum())
        assert p.n_rows == len(pdf)
        assert p.n_non_null == len(pdf) - missing
        assert m.n_null == missing
    assert {r.column_name: r.data_type for r in profile}["FL_DATE"] == "date"
    cleaned = jobs.null_counts_after_cleaning(spark, data_dir(scale)).collect()
    kept = pdf[pdf["DEP_DELAY"].notna()]
    assert [r.n_null for r in cleaned] == [int(kept[c].isna().sum()) for c in FLIGHT_COLUMNS]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pairwise_density(spark, scale):
    pdf = _flights(scale)
    bins = {}
    for c in NUMERIC_COLUMNS:
        v = pdf[c].astype(float)
        lo, hi = v.min(), v.max()
        if hi == lo:
            b = np.where(v.notna(), 0, np.nan)
        else:
            b = np.minimum(np.floor(20.0 * (v - lo) / (hi - lo)), 19)
        bins[c] = b
    expected = []
    for x, y in combinations(NUMERIC_COLUMNS, 2):
        both = ~(np.isnan(bins[x]) | np.isnan(bins[y]))
        cells = {}
        for bx, by in zip(bins[x][both], bins[y][both]):
            cells[(int(bx), int(by))] = cells.get((int(bx), int(by)), 0) + 1
        expected += [(x, y, bx, by, n) for (bx, by), n in cells.items()]
    assert_same_rows(rows_of_spark(jobs.pairwise_density(spark, data_dir(scale))), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_delay_quantiles(spark, scale):
    pdf = _flights(scale)
    rows = jobs.arrival_delay_quantiles_by_carrier(spark, data_dir(scale)).collect()
    groups = {
        (None if isinstance(k, float) and math.isnan(k) else k): g["ARR_DELAY"].dropna().to_numpy()
        for k, g in pdf.groupby("OP_CARRIER", dropna=False)
    }
    groups = {k: np.sort(v) for k, v in groups.items() if len(v)}
    assert {r.carrier for r in rows} == set(groups)
    for r in rows:
        values = groups[r.carrier]
        n = len(values)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert got in values
            lo = np.searchsorted(values, got, "left") + 1
            hi = np.searchsorted(values, got, "right")
            # Within 0.01 * n ranks of q * n; no rank can be closer than 1 in a tiny group.
            slack = max(0.01 * n, 1.0)
            assert lo - slack <= q * n + 1e-9 and hi + slack >= q * n - 1e-9


def test_flights_head_order(spark):
    pdf = _flights("odd")
    head = jobs.flights_head(spark, data_dir("odd")).toPandas()
    key = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]
    expected = pdf.sort_values(key, na_position="first", kind="stable").head(10000)
    assert len(head) == 10000
    got = [tuple(r) for r in head[key].itertuples(index=False)]
    want = [tuple(r) for r in expected[key].itertuples(index=False)]
    assert [tuple(str(v) for v in r) for r in got] == [tuple(str(v) for v in r) for r in want]


def test_sql_over_flights(spark):
    from flightdesk.plans.sql import sql_over_flights

    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flight_records.parquet"))
    n = sql_over_flights(flights, "SELECT COUNT(*) AS n FROM flights").first().n
    assert n == _flights("sf0.001").shape[0]
