"""Customer models: gold tier classification and time to repurchase."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.plans.learning.common import Learned, fit_and_score, is_held_out, learned
from takerate.plans.orders.cleaning import orders_clean
from takerate.plans.orders.dimensions import gold_customers, has_gold_flag, with_tier
from takerate.queries import query
from takerate.scratch import materialize_with_metrics
from takerate.sources.tables import read_table

RETURN_QUANTILES = {"days_q30": 0.3, "days_q60": 0.6}


def _log_amount(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def _daily_customer_totals(orders: DataFrame) -> DataFrame:
    by_customer_day = orders.groupBy(
        "id_cliente", F.unix_date("partition").alias("day")
    )
    return by_customer_day.agg(
        F.count("*").alias("n_rows"), F.sum("vr_total_pago").alias("spent")
    )


def classify_gold(orders: DataFrame, cliente: DataFrame) -> Learned:
    """Predict held-out customers' gold tier probability using logistic regression on purchase frequency and spend."""
    features = F.array(
        F.log(F.count("*")),
        F.log(F.sum("n_rows")),
        F.log1p(F.max("day") - F.min("day")),
        _log_amount(F.sum("spent")),
        _log_amount(F.max("spent")),
    )
    vectors = (
        _daily_customer_totals(orders)
        .groupBy("id_cliente")
        .agg(array_to_vector(features).alias("features"))
    )
    labels = cliente.groupBy("id_cliente").agg(
        F.bool_or(has_gold_flag()).alias("is_gold")
    )
    examples = vectors.join(labels, "id_cliente").withColumn(
        "held_out", is_held_out("id_cliente")
    )
    classifier = LogisticRegression(regParam=0.001, tol=1e-5)
    scored, model, auc = fit_and_score(classifier, examples, "is_gold", ["id_cliente"])
    predictions = scored.select(
        "id_cliente",
        "is_gold",
        "probability",
        (F.col("probability") > 0.5).alias("predicted"),
    )
    return learned("gold customers", predictions, model, area_under_roc=auc)


def _time_to_return(orders: DataFrame) -> DataFrame:
    # Each customer has at most one row per day, so window partitions stay small even for hot keys.
    customer_window = Window.partitionBy("id_cliente").orderBy("day")
    daily, metrics = materialize_with_metrics(
        _daily_customer_totals(orders), today=F.max("day")
    )
    as_of_day = F.lit(metrics["today"])
    return (
        daily.withColumns(
            {
                "nth": F.row_number().over(customer_window),
                "next_day": F.lead("day").over(customer_window),
            }
        )
        .filter((F.col("nth") == 1) & (F.col("day") < as_of_day))
        .select(
            "id_cliente",
            "spent",
            (F.coalesce("next_day", as_of_day) - F.col("day")).alias("days"),
            F.col("next_day").isNotNull().alias("returned"),
        )
    )


def predict_return_time(orders: DataFrame, cliente: DataFrame) -> Learned:
    """Predict quantiles of each customer's days to second purchase with a Weibull accelerated failure time model.

    Customers without a second purchase are right-censored at the latest order date. The features are the
    gold flag and log spend on the first purchase day.
    """
    features = F.array(F.col("is_gold").cast("double"), _log_amount(F.col("spent")))
    customers, metrics = materialize_with_metrics(
        with_tier(_time_to_return(orders), gold_customers(cliente)).withColumns(
            {
                "features": array_to_vector(features),
                "censor": F.col("returned").cast("double"),
            }
        ),
        fittable=F.min(F.when(F.col("returned"), F.col("days"))) < F.max("days"),
    )
    model, report = None, {}
    quantiles = dict.fromkeys(RETURN_QUANTILES, F.lit(None).cast("double"))
    if metrics["fittable"]:
        model = AFTSurvivalRegression(labelCol="days", maxIter=200, tol=1e-13).fit(
            customers
        )
        report = {
            "coefficients": model.coefficients.tolist(),
            "intercept": model.intercept,
            "scale": model.scale,
        }
        linear_term = sum(
            features[index] * weight
            for index, weight in enumerate(report["coefficients"])
        )
        quantiles = {
            name: F.exp(
                linear_term
                + model.intercept
                + model.scale * math.log(-math.log1p(-probability))
            )
            for name, probability in RETURN_QUANTILES.items()
        }
    predictions = customers.withColumns(quantiles).select(
        "id_cliente", "is_gold", "days", "returned", *quantiles
    )
    return learned("time to second purchase", predictions, model, **report)


@query
def gold_customer_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out customers' gold tier probability, predicted from their purchase history."""
    return classify_gold(
        orders_clean(spark, data_dir), read_table(spark, data_dir, "cliente")
    ).rows


@query
def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's observed and predicted time to second purchase."""
    return predict_return_time(
        orders_clean(spark, data_dir), read_table(spark, data_dir, "cliente")
    ).rows
