"""Monthly close pipeline: build the commission report from the raw zone in stages."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import month_label
from takerate.functions.money import money_sum, zero_if_null
from takerate.plans.commission import category_rate, flat_rate
from takerate.plans.commission.category_rate import BONUS, MONTH, PAYABLE
from takerate.plans.commission.period import ALL_MONTHS, LAST_MONTH, Period
from takerate.plans.corrections.reload import apply_corrections
from takerate.plans.orders.cleaning import parse_orders
from takerate.plans.quality.raw_zone import store_raw
from takerate.queries import query
from takerate.session import run_concurrently
from takerate.sources.metadata import read_metadata
from takerate.sources.tables import folder_tables, raw_zone_tables
from takerate.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

STAGES = ("orders", "commission", "report")
INPUT_TABLES = (
    "pedido",
    "item_pedido",
    "produto",
    "subcategoria",
    "categoria",
    "filial",
    "cidade",
    "estado",
)
RETRY_DELAY_SECONDS = 60


def _run_stages(
    runners: Mapping[str, Callable[[], None]],
    first: str,
    last: str,
    retry_delay_seconds: float,
) -> None:
    stages = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
    if not stages:
        raise ValueError(f"stage {first} comes after {last}")
    for stage in stages:
        try:
            runners[stage]()
        except Exception:
            log.exception(
                "stage %s failed; trying once more in %s seconds",
                stage,
                retry_delay_seconds,
            )
            time.sleep(retry_delay_seconds)
            runners[stage]()
        log.info("stage %s is done", stage)


def close_period(
    warehouse: Warehouse,
    period: Period = ALL_MONTHS,
    first_stage: str = STAGES[0],
    last_stage: str = STAGES[-1],
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    corrected: DataFrame | None = None,
) -> None:
    """Run the stages in order for a period, retrying a failed stage once before aborting.

    Stages are idempotent: each overwrites only the period's partitions, so an interrupted close can be rerun
    from the beginning or resumed from the unfinished stage. ``corrected`` contains the parsed rows of all
    redeliveries so far, which replace the raw zone's orders for the same days.
    """
    tables = raw_zone_tables(warehouse)
    if corrected is not None:
        tables = apply_corrections(tables, corrected)
    runners = {
        "orders": partial(category_rate.store_orders, warehouse, tables, period),
        "commission": partial(
            category_rate.store_commission, warehouse, tables, period
        ),
        "report": partial(category_rate.store_report, warehouse, period),
    }
    _run_stages(runners, first_stage, last_stage, retry_delay_seconds)


def close_flat_rate(
    warehouse: Warehouse,
    first_stage: str = STAGES[0],
    last_stage: str = STAGES[-1],
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    strict: bool = True,
) -> None:
    """Run the flat-rate stages with the same retry policy as ``close_period``. Each stage is a full refresh."""
    runners = {
        "orders": partial(
            flat_rate.store_orders, warehouse, raw_zone_tables(warehouse), strict
        ),
        "commission": partial(flat_rate.store_commission, warehouse),
        "report": partial(flat_rate.store_report, warehouse),
    }
    _run_stages(runners, first_stage, last_stage, retry_delay_seconds)


def latest_month(warehouse: Warehouse) -> str | None:
    """Return the month of the latest valid raw order, scanning older partitions only if the newest has none."""
    pedido = raw_zone_tables(warehouse)["pedido"]
    last_day = max(
        (day for day in warehouse.raw("pedido").partitions() if day[0].isdigit()),
        default=None,
    )
    for df in (
        pedido.filter(F.col("partition") == F.lit(last_day).cast("date")),
        pedido,
    ):
        if month := parse_orders(df).agg(month_label(F.max("dt_pedido"))).first()[0]:
            return month
    return None


def _daily_totals(table: Table, **aggregations: Column) -> DataFrame:
    daily = (
        table.read()
        .groupBy("partition")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return daily.select(month_label(F.col("partition")).alias("month"), *aggregations)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return monthly row counts and sums of the three curated tables for reconciling the close."""
    orders = _daily_totals(
        category_rate.orders_table(warehouse),
        n_rows=F.count("order_partner_value"),
        paid=F.sum("order_partner_value"),
    )
    commissions = _daily_totals(
        category_rate.commission_table(warehouse),
        order_commission=F.sum("order_commission"),
    )
    report = (
        category_rate.report_table(warehouse)
        .read()
        .select(F.col(MONTH).alias("month"), BONUS, PAYABLE)
    )
    return (
        orders.unionByName(commissions, allowMissingColumns=True)
        .unionByName(report, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            zero_if_null(F.sum("n_rows")).alias("n_order_rows"),
            money_sum("paid").alias("order_value"),
            money_sum("order_commission").alias("order_commission"),
            F.count(PAYABLE).alias("n_partners"),
            F.sum(BONUS).alias("bonus"),
            money_sum(PAYABLE).alias("payable"),
        )
    )


@query
def monthly_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier months, close the latest with a stop and resume, and return the control totals."""
    warehouse = Warehouse.scratch(spark)
    tables = folder_tables(spark, data_dir)
    metadata = read_metadata()
    run_concurrently(
        spark,
        lambda name: store_raw(warehouse, metadata[name], tables[name]),
        INPUT_TABLES,
    )
    closing_month = latest_month(warehouse) or LAST_MONTH
    close_period(warehouse, Period.before(closing_month))
    close_period(warehouse, Period.month(closing_month), last_stage="orders")
    close_period(warehouse, Period.month(closing_month), first_stage="commission")
    return control_totals(warehouse)
