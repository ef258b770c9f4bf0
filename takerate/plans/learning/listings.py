"""Models that predict a product listing's category and typical price.

Terms are hashed into a fixed number of features, so a model's size doesn't grow with the catalog.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import line_commission, money_sum, safe_divide
from takerate.functions.text import terms
from takerate.plans.learning.common import Learned, in_fixed_order, is_held_out, learned
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import deduplicate_items, parse_items
from takerate.plans.orders.dimensions import category_rates, build_sales_lines
from takerate.queries import query
from takerate.scratch import materialize_with_metrics
from takerate.session import run_concurrently
from takerate.sources.tables import Tables, folder_tables

N_FEATURES = 2**16
SMOOTHING_CHOICES = (0.01, 0.1, 1.0)

# About one in this many training products goes to the validation set for hyperparameter tuning.
VALIDATION_EVERY = 4

# Term frequency of the category and subcategory tokens, so the ridge penalty shrinks them less than description terms.
GROUP_FEATURE_WEIGHT = 5
RIDGE_REG_PARAM = 30.0


def _listings(tables: Tables) -> DataFrame:
    listings = tables["produto"].join(tables["subcategoria"], "id_subcategoria", "left")
    return listings.select(
        "id_produto",
        "id_subcategoria",
        "id_categoria",
        terms(F.col("ds_produto")).alias("terms"),
    )


def _fit_category_model(train_df: DataFrame, smoothing: float) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    indexer = StringIndexer(inputCol="id_categoria", outputCol="label").fit(train_df)
    classifier = NaiveBayes(smoothing=smoothing).fit(
        indexer.transform(hashing_tf.transform(train_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_categoria",
        labels=indexer.labelsArray[0],
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def _tune_smoothing(train_df: DataFrame, seed: int) -> float:
    """Return the smoothing value with the best accuracy on a hash-based validation split.

    If either fold is empty, the full training set is used for both fitting and validation.
    """
    is_validation = (
        F.pmod(F.xxhash64(F.lit(seed), "id_produto"), F.lit(VALIDATION_EVERY)) == 0
    )
    train_fold, validation_fold = train_df.filter(~is_validation), train_df.filter(
        is_validation
    )
    if train_fold.isEmpty() or validation_fold.isEmpty():
        train_fold = validation_fold = train_df

    def count_correct(smoothing: float) -> int:
        scored = _fit_category_model(train_fold, smoothing).transform(validation_fold)
        return scored.filter(
            F.col("predicted_categoria").cast("bigint") == F.col("id_categoria")
        ).count()

    scores = run_concurrently(train_df.sparkSession, count_correct, SMOOTHING_CHOICES)
    return SMOOTHING_CHOICES[scores.index(max(scores))]


def classify_categories(tables: Tables, seed: int = 0) -> Learned:
    """Predict categories for held-out and uncategorised products using naive Bayes on their descriptions."""
    listings = _listings(tables)
    is_training = F.col("id_categoria").isNotNull() & ~is_held_out("id_produto")
    train_df = in_fixed_order(listings.filter(is_training), "id_produto")
    inference_df = listings.filter(~is_training)
    model = (
        None
        if train_df.isEmpty()
        else _fit_category_model(train_df, _tune_smoothing(train_df, seed))
    )
    scored = (
        model.transform(inference_df)
        if model
        else inference_df.withColumn("predicted_categoria", F.lit(None))
    )
    predictions, metrics = materialize_with_metrics(
        scored.select(
            "id_produto", "id_categoria", F.col("predicted_categoria").cast("bigint")
        ),
        accuracy=F.avg(
            (F.col("id_categoria") == F.col("predicted_categoria")).cast("double")
        ),
    )
    return learned(
        "product categories",
        predictions,
        model,
        smoothing=model and model.stages[1].getSmoothing(),
        **metrics,
    )


def forgone_commission(tables: Tables, predictions: DataFrame) -> DataFrame:
    """Estimate lost commission per product using the rate of its predicted category.

    Only sales lines excluded from the report solely because of a missing category are counted.
    """
    uncategorised_lines = build_sales_lines(
        OrderBook.of(tables), tables, "left"
    ).filter(F.col("id_categoria").isNull())
    predicted_rates = category_rates(tables["categoria"]).toDF(
        "predicted_categoria", "predicted_rate"
    )
    return (
        uncategorised_lines.dropna(subset="id_estado")
        .join(predictions.drop("id_categoria"), "id_produto")
        .join(predicted_rates, "predicted_categoria", "left")
        .groupBy("id_produto", "predicted_categoria")
        .agg(
            F.count("*").alias("n_lines"),
            money_sum("line_total").alias("revenue"),
            money_sum(
                line_commission(F.col("line_total"), F.col("predicted_rate"))
            ).alias("forgone_commission"),
        )
    )


def predict_prices(tables: Tables) -> Learned:
    """Predict log prices for held-out products using ridge regression on terms, subcategory and category."""
    items = deduplicate_items(parse_items(tables["item_pedido"])).filter(
        F.col("vr_unitario") > 0
    )
    prices = items.groupBy("id_produto").agg(
        F.log(safe_divide(F.sum("vr_unitario"), F.count("*"))).alias("log_price")
    )
    # These tokens contain a space so they can never equal a description term.
    category_tokens = (
        F.array_repeat(
            F.concat_ws(" ", F.lit(f"{name} "), F.col(name)), GROUP_FEATURE_WEIGHT
        )
        for name in ("id_categoria", "id_subcategoria")
    )
    listings = _listings(tables).withColumn(
        "terms", F.concat(F.array_distinct("terms"), *category_tokens)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES
    )
    held_out = is_held_out("id_produto")
    products, train_stats = materialize_with_metrics(
        hashing_tf.transform(listings)
        .select("id_produto", "features")
        .join(prices.hint("merge"), "id_produto"),
        size=F.count_if(~held_out),
        mean=F.avg(F.when(~held_out, F.col("log_price"))),
    )
    baseline = train_stats["mean"] or 0.0
    model = None
    scored = products.filter(held_out).withColumn("prediction", F.lit(baseline))
    if train_stats["size"] > 1:
        ridge = LinearRegression(
            labelCol="log_price",
            regParam=RIDGE_REG_PARAM / train_stats["size"],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ).fit(products.filter(~held_out))
        model = PipelineModel([hashing_tf, ridge])
        scored = ridge.transform(products.filter(held_out))
    predictions, metrics = materialize_with_metrics(
        scored.select(
            "id_produto", "log_price", F.col("prediction").alias("predicted_log_price")
        ),
        rmse=F.sqrt(F.avg(F.pow(F.col("log_price") - F.col("predicted_log_price"), 2))),
        rmse_of_training_mean=F.sqrt(F.avg(F.pow(F.col("log_price") - baseline, 2))),
    )
    return learned("product prices", predictions, model, **metrics)


@query
def product_category_classifier(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Predict categories from descriptions so that uncategorised products can be assigned a commission rate."""
    return classify_categories(folder_tables(spark, data_dir), seed).rows


@query
def uncategorised_product_commission(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the commission lost on uncategorised listings, to show which ones to fix first."""
    tables = folder_tables(spark, data_dir)
    return forgone_commission(tables, classify_categories(tables, seed).rows)


@query
def product_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict typical product prices from catalog entries, to suggest prices for listings."""
    return predict_prices(folder_tables(spark, data_dir)).rows
