"""Models: the fitted weights sit at the optimum of the stated objective."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from flightdesk import jobs
from flightdesk.operators import models, softmax
from tests.conftest import data_dir


def _newton_optimum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept minimising mean log-loss + |w|^2 / (2n), by Newton's method."""
    n = len(y)
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(xb.shape[1])
    penalty = np.diag([1.0] * x.shape[1] + [0.0]) / n
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(xb @ theta)))
        grad = xb.T @ (p - y) / n + penalty @ theta
        hess = (xb.T * (p * (1 - p))) @ xb / n + penalty
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


def _close(a: float, b: float) -> bool:
    return abs(a - b) <= max(1e-3 * abs(b), 1e-7)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cancellation_model_reaches_the_optimum(spark, scale):
    folder = data_dir(scale)
    encoded = jobs.encode_routes(spark, folder).toPandas()
    theta = _newton_optimum(
        encoded[["origin_code", "dest_code"]].to_numpy(float), encoded["cancelled"].to_numpy(float)
    )
    weights = {r.term: r.weight for r in jobs.cancellation_model(spark, folder).collect()}
    assert _close(weights["origin_code"], theta[0])
    assert _close(weights["dest_code"], theta[1])
    assert _close(weights["intercept"], theta[2])


def test_scores_of_a_fixed_predictor(spark):
    rows = [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (1.0, 1.0)]
    scored = spark.createDataFrame(rows, "label double, prediction double")
    mse = models.prediction_mse(scored).first().mse
    r2 = models.prediction_r2(scored).first().r2
    assert mse == pytest.approx(0.25)
    assert r2 == pytest.approx(1 - 1 / (4 * 0.25))
    constant = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0)], "label double, prediction double")
    assert models.prediction_r2(constant).first().r2 is None


def test_predictions_follow_the_weights(spark):
    folder = data_dir("sf0.01")
    flights = spark.read.parquet(os.path.join(folder, "flight_records.parquet"))
    encoded = models.encode_routes(flights)
    fitted = models.fit_cancellation_model(encoded)
    scored = models.model_predictions(fitted, encoded).toPandas()
    enc = encoded.toPandas()
    w = fitted.model.coefficients.toArray()
    z = enc["origin_code"] * w[0] + enc["dest_code"] * w[1] + fitted.model.intercept
    expected = (1 / (1 + np.exp(-z)) > 0.5).astype(float)
    assert len(scored) == len(enc)
    assert sorted(scored["prediction"]) == sorted(expected)
    assert sorted(scored["label"]) == sorted(enc["cancelled"])


def test_cancellation_study_uses_the_first_rows(spark):
    folder = data_dir("sf0.01")
    row = jobs.cancellation_model_study(spark, folder).first()
    assert row.n_rows == 10000
    flights = pq.read_table(os.path.join(folder, "flight_records.parquet")).to_pandas()
    head = flights.sort_values(
        ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"], na_position="first"
    ).head(10000)
    dictionary = {a: i for i, a in enumerate(sorted(head["ORIGIN"].dropna().unique()))}
    k = len(dictionary)
    x = np.column_stack(
        [head["ORIGIN"].map(dictionary).fillna(k), head["DEST"].map(dictionary).fillna(k)]
    ).astype(float)
    theta = _newton_optimum(x, head["CANCELLED"].to_numpy(float))
    assert _close(row.origin_weight, theta[0]) and _close(row.dest_weight, theta[1])
    assert _close(row.intercept, theta[2])


def test_slot_model_classes_and_scores(spark):
    folder = data_dir("sf0.001")
    row = jobs.departure_slot_model_study(spark, folder).first()
    flights = pq.read_table(os.path.join(folder, "flight_records.parquet")).to_pandas()
    complete = flights.dropna(subset=["CRS_DEP_TIME", "WHEELS_ON", "WHEELS_OFF"])
    assert row.n_rows == len(complete)
    assert row.n_classes == complete["CRS_DEP_TIME"].nunique()
    fitted = {(r.class_label, r.feature): r.coefficient for r in row.coefficients}
    slots = sorted(complete["CRS_DEP_TIME"].unique())
    theta = np.array([[fitted[str(s), f] for f in ("WHEELS_OFF", "WHEELS_ON", "intercept")] for s in slots])
    x = np.column_stack([complete["WHEELS_OFF"], complete["WHEELS_ON"], np.ones(len(complete))])
    predicted = np.array(slots, float)[(x @ theta.T).argmax(axis=1)]
    assert row.mse == pytest.approx(((complete["CRS_DEP_TIME"] - predicted) ** 2).mean())
    coefficients = jobs.model_coefficients(spark, folder)
    kinds = {r.model for r in coefficients.select("model").distinct().collect()}
    assert kinds == {"cancellation", "departure_slot"}


def test_slot_model_ends_where_the_gradient_is_zero(spark):
    folder = data_dir("sf0.001")
    flights = spark.read.parquet(os.path.join(folder, "flight_records.parquet"))
    fitted = models.departure_slot_model(flights)
    rows = models.complete_cases(flights).toPandas()
    x = rows[["WHEELS_OFF", "WHEELS_ON"]].to_numpy(float)
    logits = x @ fitted.weights.T + fitted.intercepts
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    chance -= rows["CRS_DEP_TIME"].to_numpy()[:, None] == np.array(fitted.classes)
    n = len(rows)
    assert fitted.n_rows == n
    # Clock times reach 2,400, so these bounds are 1e-9 or less of the size of a row's own part.
    assert np.abs(chance.T @ x / n + fitted.weights / n).max() < 1e-5
    assert np.abs(chance.sum(axis=0) / n).max() < 1e-8


def test_slot_model_of_one_class_and_of_no_rows(spark):
    rows = spark.createDataFrame([(900, 910.0, 1000.0), (900, 915.0, 1010.0)], "slot int, a double, b double")
    fitted = softmax.fit_softmax(rows, "slot", ["a", "b"])
    assert fitted.classes == [900] and np.allclose(fitted.weights, 0.0)
    with pytest.raises(ValueError):
        softmax.fit_softmax(rows.limit(0), "slot", ["a", "b"])
