"""Feature engineering and k-means segmentation of partners by sales behaviour."""

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import safe_divide
from takerate.plans.learning.common import Learned, in_fixed_order, k_means, learned
from takerate.plans.orders.cleaning import orders_clean
from takerate.queries import query
from takerate.scratch import materialize, materialize_with_metrics
from takerate.session import run_concurrently

FEATURES = ("volume", "ticket", "idle", "spacing")

# k-means converges to a local optimum; the best of several restarts is usually close to the global one.
RESTARTS = 6


def scaled_features(orders: DataFrame) -> DataFrame:
    """Build four features per partner, mean-imputing missing values and scaling to unit standard deviation."""
    daily_sales = orders.groupBy(
        "id_parceiro", F.unix_date("partition").alias("day")
    ).agg(F.count("*").alias("n"), F.sum("vr_total_pago").alias("paid"))
    partners, metrics = materialize_with_metrics(
        daily_sales.groupBy("id_parceiro").agg(
            F.log(F.sum("n")).alias("volume"),
            F.log1p(
                F.greatest(
                    safe_divide(F.sum("paid") * 100, F.sum("n") * 100), F.lit(0.0)
                )
            ).alias("ticket"),
            F.max("day").alias("last_day"),
            safe_divide(F.max("day") - F.min("day"), F.count("*") - 1).alias("spacing"),
        ),
        today=F.max("last_day"),
        spacing=F.when(F.min("spacing") < F.max("spacing"), F.avg("spacing")).otherwise(
            F.min("spacing")
        ),
    )
    imputed = partners.withColumns(
        {
            "idle": (F.lit(metrics["today"]) - F.col("last_day")).cast("double"),
            "spacing": F.coalesce("spacing", F.lit(metrics["spacing"] or 0.0)),
            "imputed": F.col("spacing").isNull(),
        }
    )
    stddevs = imputed.agg(*(F.stddev_samp(name) for name in FEATURES)).first()
    scaled_cols = (
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    )
    return imputed.select("id_parceiro", *scaled_cols, "imputed").toDF(
        "id_parceiro", *FEATURES, "imputed"
    )


def _squared_distance(centroids: dict[int, list[float]]) -> Column:
    distance = F.lit(None).cast("double")
    for segment_id, centroid in centroids.items():
        sum_of_squares = sum(
            F.pow(F.col(name) - mean, 2) for name, mean in zip(FEATURES, centroid)
        )
        distance = F.when(F.col("segment") == segment_id, sum_of_squares).otherwise(
            distance
        )
    return distance


def segment(features: DataFrame, k: int = 2, seed: int = 0) -> Learned:
    """Return each partner's k-means segment and squared distance to its centroid.

    Also reports the centroids and the silhouette score.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    points = in_fixed_order(assembler.transform(features), "id_parceiro")

    def fit(restart: int) -> KMeansModel:
        return (
            k_means(k, seed * RESTARTS + restart)
            .setPredictionCol("segment")
            .fit(points)
        )

    model, clustered = None, points.withColumn("segment", F.lit(0))
    if not points.isEmpty():
        candidates = run_concurrently(points.sparkSession, fit, range(RESTARTS))
        model = min(
            candidates, key=lambda candidate: round(candidate.summary.trainingCost, 6)
        )
        clustered = materialize(model.transform(points))
    centroids = {
        segment_id: means
        for segment_id, *means in sorted(
            clustered.groupBy("segment").avg(*FEATURES).collect()
        )
    }
    silhouette = (
        ClusteringEvaluator(predictionCol="segment").evaluate(clustered)
        if len(centroids) > 1
        else None
    )
    assignments = clustered.select(
        "id_parceiro", "segment", _squared_distance(centroids).alias("squared_distance")
    )
    return learned(
        "partner segments", assignments, model, centres=centroids, silhouette=silhouette
    )


@query
def partner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled features per partner: volume, average order value, recency and mean gap between sale days."""
    return scaled_features(orders_clean(spark, data_dir))


@query
def partner_segments(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 0
) -> DataFrame:
    """Segment partners by sales behaviour."""
    return segment(partner_features(spark, data_dir), k, seed).rows
