"""Variance analysis of month-over-month commission changes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import month_number, month_number_label
from takerate.functions.money import PRECISE_MONEY, zero_if_null
from takerate.plans.orders.dimensions import sold_lines
from takerate.queries import query
from takerate.scratch import materialize_with_metrics

SMALLEST_UNIT = Decimal("0.0001")


def _scale_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute ``amount * numerator / denominator`` to four decimals, rounding half away from zero.

    The denominator must be positive. Integer arithmetic avoids the double rounding that decimal division would cause.
    """
    units = (amount * 10_000).cast("decimal(20,0)") * numerator.cast("decimal(16,0)")
    rounded = F.call_function("div", 2 * F.abs(units) + denominator, 2 * denominator)
    return F.when(units < 0, -rounded).otherwise(rounded) * F.lit(SMALLEST_UNIT)


def decompose_commission_change(lines: DataFrame) -> DataFrame:
    """Decompose each category's commission change into four additive effects, for every month after the first.

    A product sold in only one of the two months counts as gained or lost. For other products, the volume effect is
    the quantity change times the previous commission per unit, and the price effect is the remainder. If refunds
    leave either month's quantity at zero or below, the price is undefined and the whole change counts as volume.
    """
    monthly_totals, metrics = materialize_with_metrics(
        lines.groupBy(
            "id_categoria",
            "id_produto",
            month_number(F.col("partition")).alias("month"),
        ).agg(
            F.sum("quantidade").alias("quantity"),
            F.sum("line_commission").cast(PRECISE_MONEY).alias("commission"),
        ),
        first=F.min("month"),
        last=F.max("month"),
    )
    pivot_aggs = (
        F.max(F.when(F.col("age") == lag, F.col(name))).alias(prefix + name)
        for lag, prefix in enumerate(("", "previous_"))
        for name in ("quantity", "commission")
    )
    product_months = (
        monthly_totals.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("month", F.col("month") + F.col("age"))
        .filter(
            (F.col("month") > F.lit(metrics["first"]))
            & (F.col("month") <= F.lit(metrics["last"]))
        )
        .groupBy("month", "id_categoria", "id_produto")
        .agg(*pivot_aggs)
    )
    commission = F.col("commission")
    prev_commission = F.col("previous_commission")
    quantity = F.col("quantity")
    prev_quantity = F.col("previous_quantity")
    change_at_prev_price = _scale_amount(
        prev_commission, quantity - prev_quantity, prev_quantity
    )
    volume_effect = F.when(
        (quantity > 0) & (prev_quantity > 0), change_at_prev_price
    ).otherwise(commission - prev_commission)
    measures = {
        "commission": commission,
        "previous_commission": prev_commission,
        "volume_effect": volume_effect,
        "price_effect": commission - prev_commission - volume_effect,
        "gained_effect": F.when(prev_commission.isNull(), commission),
        "lost_effect": F.when(commission.isNull(), -prev_commission),
    }
    return product_months.groupBy(
        month_number_label(F.col("month")).alias("month"), "id_categoria"
    ).agg(
        *(
            zero_if_null(F.sum(measure)).cast(PRECISE_MONEY).alias(name)
            for name, measure in measures.items()
        )
    )


@query
def commission_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's month-over-month commission change to volume, price and gained or lost products."""
    return decompose_commission_change(sold_lines(spark, data_dir))
