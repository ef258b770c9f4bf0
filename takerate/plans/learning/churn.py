"""Partner churn prediction."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.dates import (
    last_complete_month,
    month_number,
    month_number_label,
)
from takerate.functions.money import zero_if_null
from takerate.plans.learning.common import Learned, fit_and_score, learned
from takerate.plans.orders.cleaning import orders_clean
from takerate.queries import query
from takerate.scratch import materialize_with_metrics


def _partner_months(orders: DataFrame) -> DataFrame:
    order_date = F.col("partition")
    return orders.groupBy(
        "id_parceiro", month_number(order_date).alias("month_number")
    ).agg(
        F.count("*").alias("n_sales"),
        F.sum("vr_total_pago").alias("revenue"),
        F.min(F.datediff(F.last_day(order_date), order_date)).alias("quiet_days"),
        F.max(order_date).alias("last_day"),
    )


def predict_churn(orders: DataFrame, seed: int = 0) -> Learned:
    """Predict each active partner's probability of no sales next month, using a random forest on sales history.

    Only complete months are used. The model is trained on all but the last two, and the second-to-last month
    is held out for evaluation. Rows for the latest month are the forecast, so their ``churned`` label is null.
    """
    monthly, metrics = materialize_with_metrics(
        _partner_months(orders), latest=last_complete_month(F.max("last_day"))
    )
    month = F.col("month_number")
    latest_month = F.lit(metrics["latest"])
    monthly = monthly.filter(month <= latest_month)
    # Each partner has at most one row per month, so window partitions stay small even for the largest partners.
    partner_window = Window.partitionBy("id_parceiro").orderBy(month)
    tenure = month - F.min(month).over(partner_window) + 1
    features = (
        F.col("n_sales"),
        F.col("revenue"),
        F.col("quiet_days"),
        zero_if_null(F.sum("n_sales").over(partner_window.rangeBetween(-3, -1))),
        F.sum("n_sales").over(partner_window) / tenure,
        F.count("*").over(partner_window) / tenure,
        tenure,
    )
    examples = monthly.select(
        "id_parceiro",
        month_number_label(month).alias("month"),
        F.when(
            month < latest_month,
            ~F.lead(month).over(partner_window).eqNullSafe(month + 1),
        ).alias("churned"),
        array_to_vector(
            F.array(*(feature.cast("double") for feature in features))
        ).alias("features"),
        (month >= latest_month - 1).alias("held_out"),
    )
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=5, minInstancesPerNode=10, seed=seed
    )
    scored, model, auc = fit_and_score(
        classifier, examples, "churned", ["id_parceiro", "month"]
    )
    predictions = scored.select("id_parceiro", "month", "churned", "probability")
    return learned("partner churn", predictions, model, area_under_roc=auc)


@query
def partner_churn_model(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the next-month churn probability for each recently active partner."""
    return predict_churn(orders_clean(spark, data_dir), seed).rows
