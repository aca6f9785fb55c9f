"""Airport encoding and the two logistic models.

The cancellation model regresses the cancellation flag on the numeric codes of the
two airports of a route; the departure-slot model classifies the scheduled
departure time from the wheels-off and wheels-on clock times.  Both minimise the
mean log-loss plus ``(1 / (2n)) * |w|^2`` with an unpenalised intercept and no
feature scaling, the objective of an L2 logistic regression with C = 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdesk.operators.lookups import bounded_broadcast
from flightdesk.operators.profiling import complete_cases
from flightdesk.operators.softmax import SoftmaxModel, fit_softmax, predict_softmax
from flightdesk.plans.parallelism import spread
from flightdesk.plans.storage import shared_dir

# Solver settings: tight enough that the weights sit within 1e-6 of the optimum.
MAX_ITER = 500
TOLERANCE = 1e-12

SLOT_FEATURES = ["WHEELS_OFF", "WHEELS_ON"]


def airport_dictionary(df: DataFrame) -> DataFrame:
    """Distinct non-NULL origins, coded 0, 1, 2, ... in code-point order: airport, code.

    Destinations are not added: both airports of a route share this one dictionary.
    The dictionary has one row per airport, so numbering it in one ordered window is
    cheap however large the flight table is.
    """
    origins = df.where(F.col("ORIGIN").isNotNull()).select(F.col("ORIGIN").alias("airport")).distinct()
    return origins.select(
        "airport", (F.row_number().over(Window.orderBy("airport")) - 1).cast("int").alias("code")
    )


def encode_routes(df: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """origin_code, dest_code and the cancelled label for every flight.

    An airport missing from the dictionary, or NULL, gets the code k, the size of the
    dictionary.  The dictionary is broadcast after its size is checked.
    """
    dictionary = airport_dictionary(df) if dictionary is None else dictionary
    # The dictionary is built once and checkpointed: its size, the broadcast check and
    # both look-ups then read the small stored table instead of the flights again.
    shared_dir(df.sparkSession)
    dictionary = dictionary.checkpoint(eager=True)
    size = dictionary.count()
    d = bounded_broadcast(dictionary)
    origin = d.select(F.col("airport").alias("_o"), F.col("code").alias("origin_code"))
    dest = d.select(F.col("airport").alias("_d"), F.col("code").alias("dest_code"))
    encoded = (
        df.select("ORIGIN", "DEST", "CANCELLED")
        .join(origin, F.col("ORIGIN") == F.col("_o"), "left")
        .join(dest, F.col("DEST") == F.col("_d"), "left")
    )
    return encoded.select(
        F.coalesce("origin_code", F.lit(size)).cast("int").alias("origin_code"),
        F.coalesce("dest_code", F.lit(size)).cast("int").alias("dest_code"),
        F.col("CANCELLED").alias("cancelled"),
    )


@dataclass
class CancellationModel:
    """A fitted cancellation model with the size of its training set."""

    model: LogisticRegressionModel
    n_rows: int


def _route_features(encoded: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=["origin_code", "dest_code"], outputCol="features")
    extra = [c for c in encoded.columns if c not in ("origin_code", "dest_code", "cancelled")]
    return assembler.transform(
        encoded.select(
            F.col("origin_code").cast("double").alias("origin_code"),
            F.col("dest_code").cast("double").alias("dest_code"),
            F.col("cancelled").alias("label"),
            *extra,
        )
    )


def fit_cancellation_model(encoded: DataFrame) -> CancellationModel:
    """Fit the penalised binary logistic regression on encoded routes.

    Identical training rows are folded into one row with a weight first: the
    weighted mean log-loss over the folded rows equals the mean over all rows, so
    the optimum is the same, and each solver pass reads at most one row per
    (origin, destination, label) instead of one per flight.  Only the folded rows
    are cached.
    """
    folded = encoded.groupBy("origin_code", "dest_code", "cancelled").agg(F.count(F.lit(1)).alias("weight"))
    data = spread(
        _route_features(folded).select("features", "label", F.col("weight").cast("double").alias("weight"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.agg(F.sum("weight")).first()[0] or 0
        lr = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1.0 / max(n, 1),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=MAX_ITER,
            tol=TOLERANCE,
        )
        model = lr.fit(data)
    finally:
        data.unpersist()
    return CancellationModel(model, int(n))


def cancellation_model(df: DataFrame) -> CancellationModel:
    """Encode every flight's route with the origin dictionary and fit the model."""
    return fit_cancellation_model(encode_routes(df))


def cancellation_weights(fitted: CancellationModel) -> DataFrame:
    """term (origin_code, dest_code, intercept) and weight of a fitted model."""
    spark = _session()
    w = fitted.model.coefficients.toArray().tolist()
    rows = [("origin_code", float(w[0])), ("dest_code", float(w[1])), ("intercept", float(fitted.model.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def model_predictions(fitted: CancellationModel, encoded: DataFrame) -> DataFrame:
    """label and hard prediction (1.0 when the probability exceeds 0.5) per training row."""
    scored = fitted.model.transform(_route_features(encoded))
    return scored.select(F.col("label"), F.col("prediction"))


def prediction_scores(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: mse (mean squared error) and r2 (1 - SSE / SST, NULL if labels are all equal)."""
    err = (F.col(label) - F.col(prediction)) ** 2
    sums = scored.agg(
        F.avg(err).alias("mse"),
        F.sum(err).alias("sse"),
        (F.var_pop(label) * F.count(label)).alias("sst"),
    )
    return sums.select("mse", F.when(F.col("sst") > 0, 1.0 - F.col("sse") / F.col("sst")).alias("r2"))


def prediction_mse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Mean squared difference of label and prediction, unrounded: mse."""
    return prediction_scores(scored, label, prediction).select("mse")


def prediction_r2(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """1 - SSE / SST of the predictions; NULL when every label is equal: r2."""
    return prediction_scores(scored, label, prediction).select("r2")


def departure_slot_model(df: DataFrame) -> SoftmaxModel:
    """Multinomial logistic regression of CRS_DEP_TIME (one class per slot) on the wheels-off and wheels-on times.

    Trains on all complete cases of ``df``, to the optimum.  Wheels times are clock minutes, so a
    solver pass never reads more than 1,440 squared cells, however many flights there are.
    """
    return fit_softmax(complete_cases(df), "CRS_DEP_TIME", SLOT_FEATURES)


def slot_predictions(fitted: SoftmaxModel, df: DataFrame) -> DataFrame:
    """Scheduled departure (label) and predicted slot (prediction), both as hhmm, of the complete cases."""
    return complete_cases(df).select(
        F.col("CRS_DEP_TIME").cast("double").alias("label"), predict_softmax(fitted, SLOT_FEATURES).alias("prediction")
    )


def _slot_rows(slot: SoftmaxModel) -> list[tuple[str, str, float]]:
    return [
        (str(label), feature, float(value))
        for label, weights, intercept in zip(slot.classes, slot.weights, slot.intercepts)
        for feature, value in zip([*SLOT_FEATURES, "intercept"], [*weights, intercept])
    ]


def slot_coefficients(slot: SoftmaxModel) -> DataFrame:
    """Weights of a fitted slot model: class_label (hhmm), feature, coefficient."""
    return _session().createDataFrame(_slot_rows(slot), "class_label string, feature string, coefficient double")


def model_coefficients(cancel: CancellationModel, slot: SoftmaxModel) -> DataFrame:
    """Fitted weights of both models as rows: model, class_label, feature, coefficient.

    The cancellation model has one row per feature for class 1.0; the slot model has
    one row per (slot, feature), the intercept included as a feature.
    """
    weights = [*cancel.model.coefficients.toArray().tolist(), cancel.model.intercept]
    rows = [("cancellation", "1.0", f, float(w)) for f, w in zip(["origin_code", "dest_code", "intercept"], weights)]
    rows += [("departure_slot", *row) for row in _slot_rows(slot)]
    return _session().createDataFrame(rows, "model string, class_label string, feature string, coefficient double")


def _session():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark


# Plain SQL statements of the encoding, over a view named flight_records.

AIRPORT_DICTIONARY_SQL = """
SELECT airport, CAST(row_number() OVER (ORDER BY airport) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT ORIGIN AS airport FROM flight_records WHERE ORIGIN IS NOT NULL)
"""

ENCODE_ROUTES_SQL = """
WITH d AS (
  SELECT airport, CAST(row_number() OVER (ORDER BY airport) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT ORIGIN AS airport FROM flight_records WHERE ORIGIN IS NOT NULL)
), k AS (SELECT CAST(COUNT(*) AS INTEGER) AS size FROM d)
SELECT COALESCE(o.code, k.size) AS origin_code, COALESCE(t.code, k.size) AS dest_code, f.CANCELLED AS cancelled
FROM flight_records f CROSS JOIN k
LEFT JOIN d o ON f.ORIGIN = o.airport
LEFT JOIN d t ON f.DEST = t.airport
"""
