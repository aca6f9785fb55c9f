"""How likely a scheduled flight is to arrive late: a stored model, tested on the latest year.

The model sees only what a schedule tells in advance: carrier, airports, month and departure hour.
"""

from __future__ import annotations

from math import inf, log

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdesk.functions.expressions import has_value, late
from flightdesk.plans.parallelism import spread

FEATURES = ["carrier", "from_airport", "to_airport", "month", "hour"]
MAX_ITER = 1000
TOLERANCE = 1e-10


def schedule_features(flights: DataFrame) -> DataFrame:
    """``flights`` with the model's features as text; a missing value is a value of its own."""
    values = [F.col("OP_CARRIER"), F.col("ORIGIN"), F.col("DEST"), F.month("FL_DATE"), F.floor(F.col("CRS_DEP_TIME") / 100) % 24]
    # The mark keeps a missing value apart from any text.
    return flights.withColumns({f: F.coalesce(F.concat(F.lit("="), v.cast("string")), F.lit("missing")) for f, v in zip(FEATURES, values)})


def _folded(flights: DataFrame) -> DataFrame:
    """Flights with an arrival delay, one row per combination of features and outcome: label, weight."""
    known = schedule_features(flights.where(has_value("ARR_DELAY")))
    return known.groupBy(*FEATURES, late().cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_late_arrivals(history: DataFrame) -> PipelineModel:
    """Logistic regression of a late arrival on one 0/1 indicator per feature value found in ``history``.

    Minimises the mean log-loss plus ``|w|^2 / (2n)``, intercept not penalised.  Flights that are equal
    to the model are folded into one weighted row first.  Raises ``ValueError`` if no flight has an arrival delay.
    """
    rows = spread(_folded(history)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.agg(F.sum("weight")).first()[0]
        if not n:
            raise ValueError("no flights with an arrival delay to learn from")
        codes, indicators = [f"{f}_code" for f in FEATURES], [f"{f}_is" for f in FEATURES]
        # A value that history lacks gets the last code, which the encoder writes as zeros.
        return Pipeline(
            stages=[
                StringIndexer(inputCols=FEATURES, outputCols=codes, handleInvalid="keep"),
                OneHotEncoder(inputCols=codes, outputCols=indicators, dropLast=True),
                VectorAssembler(inputCols=indicators, outputCol="features"),
                LogisticRegression(
                    family="binomial", weightCol="weight", regParam=1.0 / n, standardization=False, maxIter=MAX_ITER, tol=TOLERANCE
                ),
            ]
        ).fit(rows)
    finally:
        rows.unpersist()


def late_chance(model: PipelineModel, schedule: DataFrame) -> DataFrame:
    """``schedule`` with ``late_chance``, the probability that each flight arrives late."""
    scored = model.transform(schedule_features(schedule))
    return scored.select(*schedule.columns, vector_to_array("probability")[1].alias("late_chance"))


def late_arrival_forecast(flights: DataFrame, target: str) -> DataFrame:
    """Learn from all years before the latest, store the model under ``target``, and test it on the latest year.

    One row per month of that year: flights, late ones, expected late ones, the mean log-loss of the
    forecast, and that of giving every flight the share of late flights in the earlier years.
    ``PipelineModel.load(target)`` gives the model back for :func:`late_chance`.
    """
    known = flights.where(has_value("ARR_DELAY"))
    latest = known.agg(F.year(F.max("FL_DATE"))).first()[0]
    history = known.where(F.year("FL_DATE") < F.lit(latest))
    fit_late_arrivals(history).save(target)
    share = history.agg(F.avg(late().cast("double"))).first()[0]
    base_late, base_not = (-log(s) if s > 0 else inf for s in (share, 1.0 - share))

    scored = PipelineModel.load(target).transform(_folded(known.where(F.year("FL_DATE") == latest)))
    margin = vector_to_array("rawPrediction")[1]
    against = F.when(F.col("label") == 1.0, -margin).otherwise(margin)
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    weight, is_late = F.col("weight"), F.col("label") == 1.0
    total = F.sum(weight)
    return (
        scored.groupBy(F.substring("month", 2, 2).cast("int").alias("month"))
        .agg(
            total.cast("bigint").alias("flights"),
            F.sum(weight * F.col("label")).cast("bigint").alias("late"),
            F.sum(weight * vector_to_array("probability")[1]).alias("expected_late"),
            (F.sum(weight * loss) / total).alias("log_loss"),
            (F.sum(weight * F.when(is_late, base_late).otherwise(base_not)) / total).alias("base_log_loss"),
        )
        .orderBy("month")
    )
