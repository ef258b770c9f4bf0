"""Exact distribution statistics and drift detection for paid amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import month_label, month_number, month_number_label
from takerate.functions.money import safe_divide
from takerate.operators.distributions import quantile, rank_values
from takerate.operators.running import with_running_aggregates
from takerate.plans.orders.cleaning import orders_clean
from takerate.queries import query
from takerate.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Asymptotic critical value of the Kolmogorov-Smirnov test at the 1% significance level.
KS_CRITICAL_FACTOR = 1.628


def monthly_profile(orders: DataFrame) -> DataFrame:
    """Compute the minimum, maximum, moments and quartiles of ``vr_total_pago`` per month."""
    amount = F.col("vr_total_pago")
    n_total = F.col("n_total")
    month = month_label(F.col("partition")).alias("month")
    counts = materialize(orders.groupBy(month, amount).agg(F.count("*").alias("n")))
    mean = safe_divide(F.sum(amount * F.col("n")), F.sum("n"))
    # Safe to broadcast: there is only one row per month.
    totals = F.broadcast(
        counts.groupBy("month").agg(F.sum("n").alias("n_total"), mean.alias("mean"))
    )

    def central_moment(power: int) -> Column:
        return F.sum(F.col("n") * F.pow(amount - F.col("mean"), power)) / n_total

    has_variance = F.min(amount) < F.max(amount)
    variance = F.when(has_variance, central_moment(2) * n_total / (n_total - 1)).when(
        n_total > 1, 0.0
    )
    return (
        rank_values(counts, ["month"], amount)
        .join(totals, "month")
        .groupBy("month", "n_total")
        .agg(
            F.min(amount).alias("minimum"),
            F.max(amount).alias("maximum"),
            F.max("mean").alias("mean"),
            F.sqrt(variance).alias("std_dev"),
            F.when(
                has_variance, central_moment(3) / F.pow(central_moment(2), 1.5)
            ).alias("skew"),
            F.when(
                has_variance, central_moment(4) / F.pow(central_moment(2), 2) - 3
            ).alias("excess_kurtosis"),
            *(
                quantile(amount, n_total, fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ),
        )
        .withColumnRenamed("n_total", "n")
    )


def monthly_drift(orders: DataFrame) -> DataFrame:
    """Compare each month's amounts with the previous month's by the exact two-sample Kolmogorov-Smirnov statistic."""
    month = F.col("month_number")
    amount = F.col("vr_total_pago")
    counts = materialize(
        orders.groupBy(
            month_number(F.col("partition")).alias("month_number"), amount
        ).count()
    )
    samples = counts.select(
        month, amount, F.col("count").alias("own"), F.lit(0).alias("earlier")
    ).union(counts.select(month + 1, amount, F.lit(0), "count"))
    frequencies = samples.groupBy(month, amount).agg(
        F.sum("own").alias("own"), F.sum("earlier").alias("earlier")
    )
    cumulative = with_running_aggregates(
        frequencies,
        ["month_number"],
        [amount],
        sums={"own_sum": F.col("own"), "earlier_sum": F.col("earlier")},
    )
    # Safe to broadcast: there is only one row per month.
    sample_sizes = F.broadcast(
        samples.groupBy(month).agg(
            F.sum("own").alias("n"), F.sum("earlier").alias("n_before")
        )
    )
    critical_value = KS_CRITICAL_FACTOR * F.sqrt(1 / F.col("n") + 1 / F.col("n_before"))
    return (
        cumulative.join(sample_sizes, "month_number")
        .filter(F.least("n", "n_before") > 0)
        .groupBy(month, "n", "n_before")
        .agg(
            F.max(
                F.abs(
                    safe_divide("own_sum", "n") - safe_divide("earlier_sum", "n_before")
                )
            ).alias("statistic")
        )
        .select(month_number_label(month).alias("month"), "n", "n_before", "statistic")
        .withColumn("drifted", F.col("statistic") > critical_value)
    )


@query
def order_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag month-over-month drift in the distribution of paid amounts, such as after a bad data load."""
    return monthly_drift(orders_clean(spark, data_dir))


@query
def order_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of paid amounts per month, with exact moments and quartiles."""
    return monthly_profile(orders_clean(spark, data_dir))
