"""Classify a warehouse's workload from its hourly usage, for names that do not encode it."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.periods import metering_usage_date
from meterbook.models.profiles import build_load_profiles
from meterbook.operators.frames import WAREHOUSE_KEY
from meterbook.operators.usage import filter_metering_by_period
from meterbook.settings import Period
from meterbook.sinks.scratch import materialize

# 24 hourly slots for weekdays, followed by 24 for weekends.
NUM_TIME_SLOTS = 48

# Every warehouse counts as this many observations, so a busy one does not outweigh the others.
PSEUDO_OBSERVATIONS = 20


def classify_workloads(metering: DataFrame, period: Period) -> DataFrame:
    """Predict the workload of each active warehouse from its usage during the period.

    The model is multinomial naive Bayes over the share of credits per time slot. It is trained on
    usage before the period, from warehouses that follow the naming convention. The warehouse name
    only provides the label and is never used as a feature.
    """
    workloads = F.lit(list(names.WORKLOADS))
    label = F.array_position(workloads, F.col("named_workload")) - 1
    historical_features = _build_features(
        filter_metering_by_period(metering, Period.before(period.start))
    )
    training_data = materialize(
        historical_features.select("features", label.alias("label")),
        "workload-examples",
    )
    training_data = training_data.filter(F.col("label").isNotNull())
    labels = [row.label for row in training_data.select("label").distinct().collect()]

    current_features = _build_features(filter_metering_by_period(metering, period))
    if len(labels) == len(names.WORKLOADS):
        predictions = NaiveBayes().fit(training_data).transform(current_features)
    else:
        predictions = current_features.withColumn(
            "prediction", F.lit(min(labels, default=0))
        )
    predicted_workload = F.get(workloads, F.col("prediction").cast("int")).alias(
        "predicted_workload"
    )
    return predictions.select(*WAREHOUSE_KEY, "named_workload", predicted_workload)


def _build_features(metering: DataFrame) -> DataFrame:
    is_weekend = (F.weekday(metering_usage_date()) >= 5).cast("int")
    profiles = build_load_profiles(
        metering, is_weekend * 24 + F.hour("start_time"), NUM_TIME_SLOTS
    )
    pseudo_counts = F.transform(
        "profile", lambda fraction: fraction * PSEUDO_OBSERVATIONS
    )
    return profiles.select(
        *WAREHOUSE_KEY,
        names.workload("warehouse_name").alias("named_workload"),
        array_to_vector(pseudo_counts).alias("features"),
    )
