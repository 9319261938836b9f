"""Models of how completely supplies are recorded: per-ward capture rates and clusters of similar items."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.analytics.coverage import aggregate_ward_deliveries
from supplytrace.functions.quantities import safe_divide
from supplytrace.marts.gaps import CAPTURE_STAGES, sum_by_stage
from supplytrace.operators.least_squares import bounded_least_squares
from supplytrace.operators.tables import union_with_table_name
from supplytrace.schema import CLINICAL, DELIVERIES, ITEM_MONTH_KEY
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset

RATIOS = {"hc_ratio": "qty_hc", "billing_ratio": "qty_facturacion"}

# A clustering is accepted when it leaves at most this share of the variance unexplained.
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.25
MAX_KMEANS_RUNS = 10


def estimate_capture_rates(movements: DataFrame) -> DataFrame:
    """Estimate each ward's clinical capture rate from the union of deliveries and clinical records.

    An item-month's coverage is modelled as the delivery-weighted average of the rates of the wards that
    received it. The rates are fitted over all item-months by bounded least squares.
    """
    ward_deliveries = materialize(aggregate_ward_deliveries(movements))
    design_matrix = ward_deliveries.select(
        F.struct(*ITEM_MONTH_KEY).alias("observation"),
        F.col("sector_destino").alias("variable"),
        safe_divide("delivered", "item_delivered").alias("weight"),
        F.least(safe_divide("item_recorded", "item_delivered"), F.lit(1.0)).alias(
            "target"
        ),
    )
    rates = bounded_least_squares(design_matrix).toDF("sector_destino", "capture_rate")
    ward_totals = ward_deliveries.groupBy("sector_destino").agg(
        F.sum("delivered").cast("double").alias("delivered"),
        F.count("*").alias("observations"),
    )
    return ward_totals.join(rates, "sector_destino")


def ward_capture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of its deliveries that each ward records, as clinical records do not identify the ward."""
    data = Dataset(spark, data_dir)
    return estimate_capture_rates(
        union_with_table_name(
            {stage: data.movements(stage) for stage in (DELIVERIES, CLINICAL)}
        )
    )


def cluster_by_capture_rates(movements: DataFrame, clusters: int) -> DataFrame:
    """Return each delivered item's recorded and billed ratios, and its k-means ``cluster`` on those features.

    Clusters are numbered in ascending order of their centroid's recorded ratio.
    """
    items = materialize(
        movements.groupBy("insumo_codigo")
        .agg(*sum_by_stage(CAPTURE_STAGES))
        .filter("qty_entrega > 0")
        .select(
            "insumo_codigo",
            *[
                F.least(safe_divide(qty, "qty_entrega"), F.lit(1.0)).alias(name)
                for name, qty in RATIOS.items()
            ],
        )
    )
    point = F.array(*RATIOS)
    points = items.groupBy(point.alias("point")).agg(F.count("*").alias("items"))
    sample_points = sorted(row.point for row in points.take(clusters + 1))
    if len(sample_points) <= clusters:
        point_index = (
            F.array_position(F.lit(sample_points).cast("array<array<double>>"), point)
            - 1
        )
        return items.withColumn("cluster", point_index.cast("int"))
    (total_sum_squares,) = items.agg(F.count("*") * sum(map(F.var_pop, RATIOS))).first()
    model = _fit_best_kmeans(
        points.withColumn("features", array_to_vector("point")),
        clusters,
        total_sum_squares,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(items.withColumn("features", array_to_vector(point)))
    return predictions.select(*items.columns, F.get(ranks, "cluster").alias("cluster"))


def _fit_best_kmeans(
    points: DataFrame, clusters: int, total_sum_squares: float
) -> KMeansModel:
    """Fit k-means with restarts to avoid poor local optima. Return the first acceptable fit, or else the best."""
    fits = []
    for seed in range(MAX_KMEANS_RUNS):
        model = KMeans(
            k=clusters, weightCol="items", predictionCol="cluster", seed=seed, tol=1e-3
        ).fit(points)
        empty_clusters = clusters - sum(size > 0 for size in model.summary.clusterSizes)
        if (
            not empty_clusters
            and model.summary.trainingCost
            <= MAX_UNEXPLAINED_VARIANCE_RATIO * total_sum_squares
        ):
            return model
        fits.append((empty_clusters, model.summary.trainingCost, seed, model))
    return min(fits)[-1]


def item_capture_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster items by their recorded and billed ratios, to find groups with the same capture problem."""
    data = Dataset(spark, data_dir)
    return cluster_by_capture_rates(
        union_with_table_name(
            {stage: data.movements(stage) for stage in CAPTURE_STAGES}
        ),
        clusters,
    )
