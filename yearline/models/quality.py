"""Predict which incoming rows are likely to be rejected, based on historical quality flags."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.numbers import finite_or_null
from yearline.operators.cleaning import ACCEPTED_FLAG
from yearline.operators.joins import salted_lookup_join
from yearline.operators.observations import series_window, get_observations
from yearline.schemas import KEY_COLUMNS, SERIES_KEY, VALUE
from yearline.session import checkpoint_rows

_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_MISSING_FEATURE_VALUE = -1.0
_DEFAULT_RISK = 0.5


def _get_reference_values(flagged: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the `stored` value and `nearby` years' values per incoming key, ignoring flags."""
    incoming = get_observations(flagged).withColumnRenamed(VALUE, "delivered")
    matched = salted_lookup_join(
        silver, flagged.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    stored = get_observations(matched).withColumnRenamed(VALUE, "stored")
    reference = F.coalesce("stored", "delivered")
    nearby = F.array(
        *(
            F.lead(reference, offset).over(series_window())
            for offset in _NEIGHBOUR_OFFSETS
        )
    )
    return (
        incoming.join(stored, list(KEY_COLUMNS), "full")
        .withColumn("nearby", nearby)
        .dropna(subset="delivered")
        .select(*KEY_COLUMNS, "stored", F.array_compact("nearby").alias("nearby"))
    )


def _build_features() -> Column:
    """Build features comparing a value's magnitude and sign with the stored and nearby values."""
    value = finite_or_null(F.col(VALUE))
    stored = F.col("stored")

    def log_abs(number: Column) -> Column:
        return F.log(F.abs(number))

    magnitudes = F.transform("nearby", log_abs)
    distances = F.array_sort(
        F.transform(magnitudes, lambda other: F.abs(log_abs(value) - other))
    )
    opposite_sign_count = F.size(F.filter("nearby", lambda other: other * value < 0))
    features = [
        F.abs(log_abs(value) - log_abs(stored)),
        value * stored < 0,
        F.get(distances, 0),
        F.get(distances, 1),
        F.try_divide(opposite_sign_count, F.size("nearby")),
        F.array_max(magnitudes) - F.array_min(magnitudes),
        F.array_min("nearby") <= 0,
        value < 0,
    ]
    imputed = (
        F.coalesce(feature.cast("double"), F.lit(_MISSING_FEATURE_VALUE))
        for feature in features
    )
    return array_to_vector(F.array(*imputed))


def predict_rejection_risk(flagged: DataFrame, silver: DataFrame) -> DataFrame:
    """Score every incoming row with `risk`, its estimated probability of rejection.

    A random forest is trained on reviewed rows from even years. Other reviewed rows are held out
    for evaluation; `usage` records which split each row belongs to.
    """
    flag = F.col("dq_flag")
    split = F.when(flag.isNull(), "unreviewed").when(F.col("year") % 2 == 0, "train")
    examples = checkpoint_rows(
        salted_lookup_join(
            flagged, _get_reference_values(flagged, silver), KEY_COLUMNS, "left"
        ).select(
            *KEY_COLUMNS,
            VALUE,
            "dq_flag",
            split.otherwise("held_out").alias("usage"),
            _build_features().alias("features"),
        )
    )
    is_rejected = (flag != ACCEPTED_FLAG).cast("double")
    training = examples.filter(F.col("usage") == "train").withColumn(
        "label", is_rejected
    )
    if training.isEmpty():
        return examples.withColumn("risk", F.lit(_DEFAULT_RISK)).drop("features")
    # Regression on 0/1 labels yields a probability and still works when only one class is present.
    forest = RandomForestRegressor(
        predictionCol="risk", featureSubsetStrategy="0.6", minInstancesPerNode=3, seed=0
    )
    return forest.fit(training).transform(examples).drop("features")
