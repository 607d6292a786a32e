"""Forecasts at takeoff how late a flight will arrive.

The forecast is linear in what is known when a flight leaves the ground.  A model is a small
table with a row for each input: the value that stands for a missing one, and its weight.
So a forecast is one expression, without a library or a lookup, and a stored model can be
read and checked by eye.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import civil_date

INPUTS = ["departure_delay", "taxi_out", "scheduled_time", "distance"]
CONSTANT = "constant"
MODEL_DDL = "input string, missing double, weight double"
SHOWN = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
         "scheduled_departure", "departure_delay", "arrival_delay"]


def _known(name: str, missing: float) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(missing))


def train_arrival_delay(flights: DataFrame, before: dt.date) -> DataFrame:
    """A model learnt from the flights dated earlier than ``before`` that have both delays.

    A missing input counts as its mean.  Without flights to learn from, the forecast is the
    departure delay.
    """
    past = flights.where((civil_date("year", "month", "day") < F.lit(before))
                         & F.col("arrival_delay").isNotNull() & F.col("departure_delay").isNotNull())
    found = past.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in INPUTS]).first()
    means = {c: found[c] or 0.0 for c in INPUTS}
    weights = {"departure_delay": 1.0}
    if found.n:
        rows = past.select(F.col("arrival_delay").cast("double").alias("label"),
                           *[_known(c, means[c]).alias(c) for c in INPUTS])
        model = LinearRegression(solver="normal").fit(
            VectorAssembler(inputCols=INPUTS, outputCol="features").transform(rows))
        weights = dict(zip([*INPUTS, CONSTANT], [*map(float, model.coefficients), float(model.intercept)]))
    return flights.sparkSession.createDataFrame(
        [(c, means.get(c, 1.0), weights.get(c, 0.0)) for c in [*INPUTS, CONSTANT]], MODEL_DDL)


def forecast_arrival_delay(flights: DataFrame, model: DataFrame, since: dt.date) -> DataFrame:
    """Every flight dated ``since`` or later that has left, with ``predicted_delay`` in minutes.

    Only the model's inputs are looked at; none of them is known later than at takeoff.
    """
    weight = {r.input: (r.missing, r.weight) for r in model.collect()}  # one row for each input
    predicted = F.lit(weight[CONSTANT][1])
    for name in INPUTS:
        missing, w = weight[name]
        predicted = predicted + _known(name, missing) * w
    return flights.where((civil_date("year", "month", "day") >= F.lit(since))
                         & F.col("departure_delay").isNotNull()).select(
        *SHOWN, predicted.alias("predicted_delay"))


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """A model that was written as Parquet."""
    return spark.read.schema(MODEL_DDL).parquet(path)
