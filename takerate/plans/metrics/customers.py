"""Customer acquisition and retention metrics per partner, and RFM scores per customer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.dates import month_label, month_number, month_number_label
from takerate.functions.money import MONEY, money_sum, safe_divide
from takerate.operators.running import with_row_number
from takerate.operators.series import day_gaps
from takerate.plans.orders.cleaning import orders_clean
from takerate.plans.orders.dimensions import gold_customers, with_tier
from takerate.queries import query
from takerate.scratch import materialize_with_count
from takerate.sources.tables import read_table

PARTNER_CUSTOMER_KEY = ("id_parceiro", "id_cliente")
N_SCORES = 5


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention per partner and first-purchase month cohort."""
    months = orders.groupBy(*PARTNER_CUSTOMER_KEY).agg(
        F.collect_set(month_number(F.col("partition"))).alias("months")
    )
    activity = months.select(
        "id_parceiro",
        F.array_min("months").alias("cohort"),
        F.explode("months").alias("month"),
    )
    cohort_size = F.max("n_customers").over(Window.partitionBy("id_parceiro", "cohort"))
    return (
        activity.groupBy("id_parceiro", "cohort", "month")
        .agg(F.count("*").alias("n_customers"))
        .select(
            "id_parceiro",
            month_number_label(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("month_offset"),
            "n_customers",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", safe_divide("n_customers", "cohort_size"))
    )


def gap_statistics() -> list[Column]:
    """Return aggregate expressions for the output of ``day_gaps``.

    The exact median keeps one counter per distinct gap, so its memory use is bounded by the number of calendar days.
    """
    return [
        F.count_if(F.col("nth") == 1).alias("n_returning"),
        F.count("gap").alias("n_gaps"),
        F.avg("gap").alias("mean_days"),
        F.percentile("gap", 0.5).alias("median_days"),
    ]


def repurchase_gaps(orders: DataFrame) -> DataFrame:
    """Summarize the days between customers' consecutive purchases from each partner."""
    gaps = day_gaps(orders, PARTNER_CUSTOMER_KEY, "partition").dropna(subset="gap")
    return gaps.groupBy("id_parceiro").agg(
        *gap_statistics(), F.percentile("gap", 0.9).alias("p90_days")
    )


def gold_statistics() -> list[Column]:
    """Return aggregate expressions for acquisition count, gold count and gold share. Requires an ``is_gold`` column."""
    n_acquired = F.count("*")
    n_gold = F.count_if("is_gold")
    return [
        n_acquired.alias("n_acquired"),
        n_gold.alias("n_gold"),
        safe_divide(n_gold, n_acquired).alias("gold_share"),
    ]


def gold_share_of_acquisitions(orders: DataFrame, cliente: DataFrame) -> DataFrame:
    """Compute the number of new customers and their gold share per partner and month."""
    acquisitions = orders.groupBy(*PARTNER_CUSTOMER_KEY).agg(
        month_label(F.min("partition")).alias("month")
    )
    return (
        with_tier(acquisitions, gold_customers(cliente))
        .groupBy("id_parceiro", "month")
        .agg(*gold_statistics())
    )


def _ntile(row_number: Column, n_rows: int, n_tiles: int) -> Column:
    tile_size, remainder = divmod(n_rows, n_tiles)
    upper_bounds = (
        tile * tile_size + min(tile, remainder) for tile in range(1, n_tiles)
    )
    return sum(((row_number > bound).cast("int") for bound in upper_bounds), F.lit(1))


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Assign each customer a quintile score for recency, frequency and monetary value (RFM)."""
    customers, n_customers = materialize_with_count(
        orders.groupBy("id_cliente").agg(
            F.max("partition").alias("last_day"),
            F.count_distinct("id_pedido").alias("n_orders"),
            money_sum("vr_total_pago").alias("spent"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_day"),
        "frequency_score": F.col("n_orders"),
        "spending_score": F.col("spent"),
    }
    values = F.array(*(measure.cast(MONEY) for measure in measures.values()))
    unpivoted = customers.select(
        "id_cliente", F.posexplode(values).alias("measure", "value")
    )
    ranked = with_row_number(
        unpivoted, ["measure"], ["value", "id_cliente"], "position"
    )
    score = _ntile(F.col("position"), n_customers, N_SCORES)
    scores = ranked.groupBy("id_cliente").agg(
        *(
            F.max(F.when(F.col("measure") == index, score)).alias(name)
            for index, name in enumerate(measures)
        )
    )
    return customers.join(scores, "id_cliente")


@query
def partner_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer cohort retention for each partner."""
    return cohort_retention(orders_clean(spark, data_dir))


@query
def repurchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the time between repeat purchases from the same partner."""
    return repurchase_gaps(orders_clean(spark, data_dir))


@query
def gold_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of gold customers among each partner's newly acquired customers, per month."""
    return gold_share_of_acquisitions(
        orders_clean(spark, data_dir), read_table(spark, data_dir, "cliente")
    )


@query
def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return rfm_scores(orders_clean(spark, data_dir))
