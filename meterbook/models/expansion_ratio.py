"""Predict an expansion ratio for every database, including those that cannot be sampled."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.amounts import total
from meterbook.operators.frames import DATABASE_KEY
from meterbook.operators.skew import salted_join
from meterbook.operators.usage import measured
from meterbook.sinks.scratch import materialize

NUM_FOLDS = 5

# Shrinkage strength: the label count at which a category's median effect is shrunk by half.
PRODUCT_PRIOR_LABELS = 0.5
FEATURE_PRIOR_LABELS = 30.0

# Predicted log ratios are clipped to this magnitude, so that every ratio is finite and positive.
MAX_LOG_RATIO = 700.0


def predict_ratios(
    database_inventory: DataFrame, ratios: DataFrame, storage: DataFrame
) -> DataFrame:
    """Return each inventoried database's ``cached_ratio`` and out-of-fold ``predicted_ratio``.

    The log ratio is modelled as an intercept, plus an effect for the product (the name's prefix),
    plus effects for account type, age, size and churn. Each is estimated as the median residual of
    the preceding stages, which makes it robust to extreme outliers in the labels.

    Databases are hashed into folds by key, and each fold is predicted by a model trained only on
    the other folds. All models are fitted together, with the fold as an extra grouping column.
    """
    databases = materialize(
        _build_features(database_inventory, ratios, storage), "ratio-features"
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold")
    )
    labelled = databases.filter(F.col("label").isNotNull())
    train_df = labelled.withColumn("fold", F.explode(other_folds))

    intercepts = dict(_estimate_effects(train_df, [], F.lit(0.0), 0.0).collect())
    intercept = F.get(
        F.lit([intercepts.get(fold, 0.0) for fold in range(NUM_FOLDS)]), "fold"
    )
    product_effects = materialize(
        _estimate_effects(train_df, ["product"], intercept, PRODUCT_PRIOR_LABELS),
        "products",
    )

    def explode_features(df: DataFrame) -> DataFrame:
        base_df = salted_join(
            df, product_effects, ["fold", "product"], "database_name", "left"
        )
        base_df = materialize(
            base_df.withColumn("base", intercept + F.zeroifnull("effect")),
            "ratio-bases",
        )
        return base_df.withColumn("trait", F.explode("traits")).drop("effect", "traits")

    feature_effects = _estimate_effects(
        explode_features(train_df), ["trait"], F.col("base"), FEATURE_PRIOR_LABELS
    )
    # Sum as decimals so that predictions do not depend on row order.
    log_ratio = F.max("base") + total(F.col("effect").cast("decimal(18,12)"))
    clipped = F.greatest(
        F.least(log_ratio, F.lit(MAX_LOG_RATIO)), F.lit(-MAX_LOG_RATIO)
    )
    return (
        salted_join(
            explode_features(databases),
            feature_effects,
            ["fold", "trait"],
            "database_name",
            "left",
        )
        .groupBy(*DATABASE_KEY)
        .agg(
            F.max("ratio").alias("cached_ratio"),
            F.exp(clipped).alias("predicted_ratio"),
        )
    )


def _build_features(
    database_inventory: DataFrame, ratios: DataFrame, storage: DataFrame
) -> DataFrame:
    lifecycles = database_inventory.groupBy(*DATABASE_KEY).agg(
        F.year(F.min("created_on")).alias("born"),
        F.bool_and(F.col("dropped_on").isNotNull()).alias("dropped"),
    )
    sizes = (
        measured(storage)
        .groupBy(*DATABASE_KEY)
        .agg(
            F.avg("average_database_bytes").alias("live"),
            F.avg("average_failsafe_bytes").alias("failsafe"),
        )
    )
    upper_name = F.translate("database_name", ascii_lowercase, ascii_uppercase)
    features = {
        "type": names.account_type(upper_name),
        "born": F.col("born"),
        "dropped": F.col("dropped"),
        "size": F.floor(F.log10("live")),
        "churn": F.floor(
            10 * F.try_divide("failsafe", F.col("live") + F.col("failsafe"))
        ),
    }
    encoded_features = (
        F.concat_ws("=", F.lit(key), value.cast("string"))
        for key, value in features.items()
    )
    ratio = F.col("ratio")
    return (
        lifecycles.join(sizes, DATABASE_KEY, "left")
        .join(ratios, DATABASE_KEY, "left")
        .select(
            *DATABASE_KEY,
            ratio,
            F.when((ratio > 0) & (ratio < math.inf), F.ln(ratio)).alias("label"),
            F.pmod(F.hash(*DATABASE_KEY), F.lit(NUM_FOLDS)).alias("fold"),
            F.regexp_extract(upper_name, r"^[^_\p{L}]*(\p{L}*)", 1).alias("product"),
            F.array(*encoded_features).alias("traits"),
        )
    )


def _estimate_effects(
    train_df: DataFrame, group_cols: list[str], baseline: Column, prior_labels: float
) -> DataFrame:
    """Return the median residual per fold and ``group_cols``, shrunk towards 0.

    An exact median keeps one counter per distinct value. Rounding the residuals to two decimal
    places bounds the number of counters, however many databases are in a group.
    """
    median_residual = F.median(F.rint((F.col("label") - baseline) * 100)) / 100
    shrinkage_factor = F.count("*") / (F.count("*") + prior_labels)
    return train_df.groupBy("fold", *group_cols).agg(
        (median_residual * shrinkage_factor).alias("effect")
    )
