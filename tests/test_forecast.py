"""The late-arrival forecast equals a Newton solve of the same objective, and its stored model scores new schedules."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from flightdesk.operators import forecast
from tests.conftest import data_dir


def _expected(flights: pd.DataFrame) -> pd.DataFrame:
    flights = flights[flights["ARR_DELAY"].notna()]
    day = pd.to_datetime(flights["FL_DATE"])
    parts = pd.DataFrame(
        {
            "carrier": flights["OP_CARRIER"].fillna("none"), "origin": flights["ORIGIN"], "dest": flights["DEST"],
            "month": day.dt.month, "hour": flights["CRS_DEP_TIME"] // 100 % 24,
        }
    )
    x = pd.get_dummies(parts, columns=list(parts)).to_numpy(float)
    y = (flights["ARR_DELAY"] > 0).to_numpy(float)
    test = (day.dt.year == day.dt.year.max()).to_numpy()
    x = x[:, x[~test].any(axis=0)]
    train = np.hstack([x[~test], np.ones((sum(~test), 1))])
    penalty = np.append(np.ones(x.shape[1]), 0.0)
    theta = np.zeros(train.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-train @ theta))
        step = np.linalg.solve((train.T * (p * (1 - p))) @ train + np.diag(penalty), train.T @ (p - y[~test]) + penalty * theta)
        theta -= step
        if np.abs(step).max() < 1e-10:
            break
    p, late, share = 1 / (1 + np.exp(-(x[test] @ theta[:-1] + theta[-1]))), y[test], y[~test].mean()
    loss = lambda q: -np.log(np.where(late == 1, q, 1 - q))
    rows = pd.DataFrame({"month": parts["month"][test], "flights": 1, "late": late, "expected": p, "loss": loss(p), "base": loss(share)})
    return rows.groupby("month").agg({"flights": "sum", "late": "sum", "expected": "sum", "loss": "mean", "base": "mean"}).reset_index()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_equals_a_newton_solve(spark, scratch_dir, scale):
    path = os.path.join(data_dir(scale), "flight_records.parquet")
    report = forecast.late_arrival_forecast(spark.read.parquet(path), f"{scratch_dir}/forecast-{scale}").toPandas()
    expected = _expected(pq.read_table(path).to_pandas())
    assert report[["month", "flights", "late"]].to_numpy().tolist() == expected[["month", "flights", "late"]].to_numpy().tolist()
    assert np.allclose(report["expected_late"], expected["expected"], rtol=1e-4)
    assert np.allclose(report["log_loss"], expected["loss"], rtol=1e-4)
    assert np.allclose(report["base_log_loss"], expected["base"], rtol=1e-9)


def test_stored_model_scores_new_schedules(spark, scratch_dir):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flight_records.parquet"))
    forecast.fit_late_arrivals(flights).save(f"{scratch_dir}/late-model")
    # An invented schedule: airports, carrier and hour that no flight of the history has.
    schedule = spark.sql("SELECT DATE'2030-07-01' FL_DATE, 'none' OP_CARRIER, '???' ORIGIN, CAST(NULL AS STRING) DEST, 2400 CRS_DEP_TIME")
    row = forecast.late_chance(PipelineModel.load(f"{scratch_dir}/late-model"), schedule).first()
    assert row.OP_CARRIER == "none" and 0.0 < row.late_chance < 1.0


def test_no_history_is_an_error(spark, scratch_dir):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flight_records.parquet"))
    with pytest.raises(ValueError):
        forecast.late_arrival_forecast(flights.where("year(FL_DATE) = 2015"), f"{scratch_dir}/no-history")
