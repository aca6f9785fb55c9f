"""The two model studies, end to end.

Each study takes the first 10,000 flights in the flight-key order as its training
set, fits its model and scores it on the same rows (there is no hold-out set).  The
training rows are checkpointed once, so every later pass (dictionary, fit,
predictions, scores) sees exactly the same rows even where the order has ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdesk.operators.cleaning import flights_head
from flightdesk.plans.storage import shared_dir
from flightdesk.operators.models import (
    airport_dictionary,
    departure_slot_model,
    encode_routes,
    fit_cancellation_model,
    model_predictions,
    prediction_scores,
    slot_coefficients,
    slot_predictions,
)

TRAINING_ROWS = 10000


def training_set(df: DataFrame, n: int = TRAINING_ROWS) -> DataFrame:
    """The first ``n`` flights in flight-key order, checkpointed to cut the lineage."""
    shared_dir(df.sparkSession)
    return flights_head(df, n).checkpoint(eager=True)


def cancellation_model_study(df: DataFrame, n: int = TRAINING_ROWS) -> DataFrame:
    """One row: n_rows, origin_weight, dest_weight, intercept, mse, r2.

    The dictionary is built from the training rows' origins only.
    """
    train = training_set(df, n)
    encoded = encode_routes(train, airport_dictionary(train))
    fitted = fit_cancellation_model(encoded)
    scored = model_predictions(fitted, encoded)
    w = fitted.model.coefficients.toArray().tolist()
    return prediction_scores(scored).select(
        F.lit(fitted.n_rows).cast("bigint").alias("n_rows"),
        F.lit(float(w[0])).alias("origin_weight"),
        F.lit(float(w[1])).alias("dest_weight"),
        F.lit(float(fitted.model.intercept)).alias("intercept"),
        "mse",
        "r2",
    )


def departure_slot_model_study(df: DataFrame, n: int = TRAINING_ROWS) -> DataFrame:
    """One row: n_rows, n_classes, iterations, coefficients, mse, r2 of the slot model on its training rows.

    Training rows are the complete cases of the first ``n`` flights; predicted slots
    are mapped back to hhmm before scoring, so the scores compare clock times.
    """
    train = training_set(df, n)
    fitted = departure_slot_model(train)
    scored = slot_predictions(fitted, train)
    weights = slot_coefficients(fitted).agg(F.collect_list(F.struct("class_label", "feature", "coefficient")).alias("coefficients"))
    return prediction_scores(scored).crossJoin(weights).select(
        F.lit(fitted.n_rows).cast("bigint").alias("n_rows"),
        F.lit(len(fitted.classes)).cast("int").alias("n_classes"),
        F.lit(fitted.steps).cast("int").alias("iterations"),
        "coefficients",
        "mse",
        "r2",
    )
