"""Predict the probability that a delivery gets no clinical record, so that staff can follow up early."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplytrace.operators.proximity import flag_matches_in_window
from supplytrace.operators.skew import lookup_join
from supplytrace.schema import CLINICAL, DELIVERIES, SUPPLY_MATCH_KEY
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset

# Target-encoded features: the historical rate of unrecorded deliveries in a group. Each entry holds the
# grouping columns and the prior rate that small groups shrink towards.
RATE_FEATURES = {
    "ward_rate": (["sector_destino"], "overall_rate"),
    "item_rate": (["insumo_codigo"], "overall_rate"),
    "supply_rate": (SUPPLY_MATCH_KEY, "item_rate"),
}

# Weight of the prior rate, in deliveries.
PRIOR_DELIVERIES = 5


def predict_unrecorded(
    deliveries: DataFrame, records: DataFrame, since: date, days: int = 3
) -> DataFrame:
    """Return the predicted ``risk`` and actual ``unrecorded`` outcome of each delivery dated ``since`` or later.

    To avoid data leakage, the logistic regression is trained only on deliveries whose matching window
    of ``days`` closed before ``since``.
    """
    df = deliveries.select("id", "fecha", "sector_destino", *SUPPLY_MATCH_KEY)
    unrecorded = ~F.col("answered")
    label = F.when(
        F.col("fecha") < since - timedelta(days=days), unrecorded.cast("int")
    )
    flagged = flag_matches_in_window(
        df, records, SUPPLY_MATCH_KEY, F.unix_date("fecha"), before=0, after=days
    )
    labelled = materialize(flagged.withColumn("label", label))
    label_count, positive_count = labelled.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()

    encoded = labelled.withColumn(
        "overall_rate", F.lit((positive_count + 1) / (label_count + 2))
    )
    risk = F.col("overall_rate")
    if 0 < positive_count < label_count:
        for name, (keys, prior_col) in RATE_FEATURES.items():
            encoded = _with_smoothed_rate(
                encoded, labelled, name, keys, F.col(prior_col)
            )
        log_odds = array_to_vector(
            F.array(*[F.log(F.col(name) / (1 - F.col(name))) for name in RATE_FEATURES])
        )
        encoded = materialize(
            encoded.select("id", "fecha", "answered", "label", *RATE_FEATURES)
        ).withColumn("features", log_odds)
        model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=30).fit(
            encoded.dropna(subset="label")
        )
        encoded = model.transform(encoded)
        risk = vector_to_array(F.col("probability"))[1]
    # Round to six decimals to hide floating-point noise in the fit, which depends on summation order.
    return encoded.filter(F.col("fecha") >= since).select(
        F.col("id").alias("entrega_id"),
        unrecorded.alias("unrecorded"),
        F.round(risk, 6).alias("risk"),
    )


def _with_smoothed_rate(
    df: DataFrame, labelled: DataFrame, name: str, keys: Sequence[str], prior: Column
) -> DataFrame:
    """Add the smoothed leave-one-out rate of unrecorded deliveries, grouped by ``keys``."""
    counts = materialize(
        labelled.groupBy(*keys).agg(
            F.count("label").alias("seen"), F.sum("label").alias("missed")
        )
    )
    other_count = F.col("seen") - F.col("label").isNotNull().cast("int")
    other_positives = F.zeroifnull("missed") - F.zeroifnull("label")
    rate = (other_positives + PRIOR_DELIVERIES * prior) / (
        other_count + PRIOR_DELIVERIES
    )
    return (
        lookup_join(df, counts, keys, like=labelled)
        .withColumn(name, rate)
        .drop("seen", "missed")
    )


def unrecorded_delivery_risk(
    spark: SparkSession, data_dir: str, since: date = date(2026, 1, 1)
) -> DataFrame:
    """Train on earlier deliveries and predict each recent one's risk of getting no clinical record."""
    data = Dataset(spark, data_dir)
    return predict_unrecorded(
        data.movements(DELIVERIES), data.movements(CLINICAL), since
    )
