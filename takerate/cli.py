"""Load the warehouse, close a month, apply corrections, and run queries and streams."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

import yaml
from pyspark.sql import DataFrame

from takerate.plans.commission.category_rate import report_table
from takerate.plans.commission.close import (
    RETRY_DELAY_SECONDS,
    STAGES,
    close_flat_rate,
    close_period,
)
from takerate.plans.commission.period import ALL_MONTHS, Period
from takerate.plans.corrections import reload, upsert
from takerate.plans.corrections.deliveries import parse_corrections, quarantine_lines
from takerate.plans.corrections.restatement import restate
from takerate.plans.exports.publishing import DEFAULT_TABLE, publish_report
from takerate.plans.orders.attribution import inspect_order_matches
from takerate.plans.orders.cleaning import get_latest_orders, parse_orders
from takerate.plans.quality.raw_zone import load_folder
from takerate.queries import all_queries
from takerate.session import get_or_create_session
from takerate.sources.metadata import DEFAULT_METADATA, read_metadata
from takerate.sources.tables import SCHEMAS, raw_zone_tables
from takerate.sources.warehouse import Warehouse
from takerate.streaming import clusters, conversions, orders, requests, sessions, words
from takerate.streaming.job import file_stream

Command = Callable[[argparse.Namespace], int | None]

# Stream name -> (source table, job class, function that returns the job's static inputs from the warehouse).
STREAMS = {
    "order-ingest": ("pedido", orders.OrderIngest, lambda warehouse: ()),
    "commission": (
        "pedido",
        orders.LiveCommission,
        lambda warehouse: (
            raw_zone_tables(warehouse),
            orders.live_report_table(warehouse),
        ),
    ),
    "line-clusters": ("item_pedido", clusters.OrderLineClusters, lambda warehouse: ()),
    "page-counts": ("acesso_log", requests.PageCounts, lambda warehouse: ()),
    "error-rates": ("acesso_log", requests.ErrorRates, lambda warehouse: ()),
    "active-customers": (
        "acesso_log",
        requests.ActiveCustomers,
        lambda warehouse: (raw_zone_tables(warehouse)["cliente"],),
    ),
    "top-categories": (
        "acesso_log",
        requests.TopCategories,
        lambda warehouse: (raw_zone_tables(warehouse)["categoria"],),
    ),
    "minute-traffic": ("acesso_log", requests.MinuteTraffic, lambda warehouse: ()),
    "sessions": ("acesso_log", sessions.CustomerSessions, lambda warehouse: ()),
    "view-purchase": ("events", conversions.ViewPurchaseJoin, lambda warehouse: ()),
    "view-conversion": ("events", conversions.ViewConversion, lambda warehouse: ()),
    "word-count": ("documents", words.WordCount, lambda warehouse: ()),
}


def period(text: str) -> Period:
    """Parse a period argument: ``all``, ``previous`` (last calendar month), or a month as ``yyyy-MM``."""
    if text == "all":
        return ALL_MONTHS
    return Period.month(
        Period.before(f"{date.today():%Y-%m}").last if text == "previous" else text
    )


def parameter(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` argument, reading the value as YAML."""
    name, value = text.split("=", 1)
    return name, yaml.safe_load(value)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(
        get_or_create_session(f"takerate {args.command}", metastore=True),
        args.warehouse,
        args.prefix,
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _read_corrections(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    lines_df = warehouse.spark.read.parquet(args.deliveries)
    quarantine_lines(lines_df, args.quarantine)
    return parse_corrections(lines_df)


def _load(args: argparse.Namespace) -> int:
    """Load a folder of delimited source files into the raw zone."""
    metadata = read_metadata(args.metadata)
    results = load_folder(
        _open_warehouse(args),
        args.source_dir,
        metadata,
        not args.lenient,
        args.append,
        args.by_day,
    )
    return int(any(result.refused for result in results))


def _build_curated(args: argparse.Namespace) -> None:
    """Build the curated commission tables from the raw zone."""
    warehouse = _open_warehouse(args)
    corrections_df = (
        parse_corrections(warehouse.spark.read.parquet(args.deliveries))
        if args.deliveries
        else None
    )
    close_period(
        warehouse,
        args.month,
        args.first_stage,
        args.last_stage,
        args.retry_delay,
        corrections_df,
    )


def _build_flat_rate_curated(args: argparse.Namespace) -> None:
    """Build the flat-rate commission tables from the raw zone."""
    close_flat_rate(
        _open_warehouse(args),
        args.first_stage,
        args.last_stage,
        args.retry_delay,
        not args.lenient,
    )


def _match_shared_order(args: argparse.Namespace) -> None:
    """Show which items of a shared order match which partner's paid amount."""
    _write_or_show(
        inspect_order_matches(raw_zone_tables(_open_warehouse(args)), args.order), args
    )


def _apply_corrections(args: argparse.Namespace) -> None:
    """Apply corrections to a stored order table, initializing it from the raw zone if needed."""
    warehouse = _open_warehouse(args)
    table, store_original, apply_corrections = {
        "day": (
            reload.reloaded_table(warehouse),
            reload.store_original,
            reload.reload_days,
        ),
        "key": (
            upsert.merged_table(warehouse),
            upsert.store_original,
            upsert.merge_corrections,
        ),
    }[args.by]
    if not table.exists() or not table.partitions():
        store_original(
            table, get_latest_orders(parse_orders(raw_zone_tables(warehouse)["pedido"]))
        )
    apply_corrections(table, _read_corrections(warehouse, args))


def _restate(args: argparse.Namespace) -> None:
    """Propagate corrected days to the curated tables and the report, and list the changes."""
    warehouse = _open_warehouse(args)
    _write_or_show(
        restate(
            warehouse, raw_zone_tables(warehouse), _read_corrections(warehouse, args)
        ),
        args,
    )


def _publish(args: argparse.Namespace) -> None:
    """Copy the stored report into a relational database."""
    publish_report(report_table(_open_warehouse(args)).read(), args.url, args.table)


def _describe(args: argparse.Namespace) -> None:
    """List the tables and columns in the raw and curated zones."""
    _write_or_show(_open_warehouse(args).describe(), args)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    _write_or_show(_open_warehouse(args).spark.sql(args.statement), args)


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in a folder."""
    warehouse = _open_warehouse(args)
    source, job_cls, static_inputs = STREAMS[args.job]
    job = job_cls(
        warehouse.spark,
        f"{args.warehouse}/streams/{args.job}",
        *static_inputs(warehouse),
        **dict(args.set),
    )
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(
        file_stream(warehouse.spark, args.inbox, SCHEMAS[source], args.format),
        **trigger,
    ).awaitTermination()
    _write_or_show(job.result(), args)


def _query(args: argparse.Namespace) -> None:
    """Run a query on a raw zone, or on a folder of Parquet source tables."""
    spark = get_or_create_session(f"takerate {args.name}")
    _write_or_show(
        all_queries()[args.name](spark, args.data_dir, **dict(args.set)), args
    )


def _list_queries(args: argparse.Namespace) -> None:
    """List all available queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    warehouse, output, tuning, stages, lenient, deliveries = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="absolute path or URI of the warehouse"
    )
    warehouse.add_argument(
        "--prefix", default="", help="put before the database names raw and curated"
    )
    output.add_argument(
        "--output",
        help="new Parquet folder for the whole result, instead of showing it",
    )
    output.add_argument("--rows", type=int, default=100, help="rows to show")
    tuning.add_argument(
        "--set", type=parameter, action="append", default=[], metavar="PARAMETER=VALUE"
    )
    stages.add_argument("--first-stage", choices=STAGES, default=STAGES[0])
    stages.add_argument("--last-stage", choices=STAGES, default=STAGES[-1])
    stages.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before a retry",
    )
    lenient.add_argument(
        "--lenient", action="store_true", help="report failed checks but write anyway"
    )
    deliveries.add_argument(
        "--deliveries", required=True, help="Parquet table of the raw redelivered lines"
    )
    deliveries.add_argument(
        "--quarantine", help="folder that rejected lines are added to"
    )

    parser = argparse.ArgumentParser(prog="takerate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load, warehouse, lenient)
    load.add_argument(
        "--source-dir", required=True, help="folder that holds NAME.csv for each table"
    )
    load.add_argument(
        "--metadata",
        default=DEFAULT_METADATA,
        help="YAML file that describes the source files",
    )
    load.add_argument(
        "--append",
        action="store_true",
        help="add to unpartitioned tables instead of replacing them",
    )
    load.add_argument(
        "--by-day",
        action="store_true",
        help="in tables stored by day, replace only the delivered days",
    )
    close = add_command("close", _build_curated, warehouse, stages)
    close.add_argument(
        "--month", type=period, required=True, help="yyyy-MM, previous or all"
    )
    close.add_argument(
        "--deliveries",
        help="Parquet table of raw redelivered lines, which replace their days",
    )
    add_command("close-flat-rate", _build_flat_rate_curated, warehouse, stages, lenient)
    add_command("probe", _match_shared_order, warehouse, output).add_argument(
        "order", type=int
    )
    correct = add_command("correct", _apply_corrections, warehouse, deliveries)
    correct.add_argument(
        "--by",
        choices=("day", "key"),
        required=True,
        help="replace whole days, or merge rows",
    )
    add_command("restate", _restate, warehouse, deliveries, output)
    publish = add_command("publish", _publish, warehouse)
    publish.add_argument("--url", required=True, help="JDBC URL of the database")
    publish.add_argument("--table", default=DEFAULT_TABLE)
    add_command("describe", _describe, warehouse, output)
    add_command("sql", _sql, warehouse, output).add_argument("statement")
    stream = add_command("stream", _stream, warehouse, output, tuning)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder that the files arrive in"
    )
    stream.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '30 seconds'",
    )
    query = add_command("query", _query, output, tuning)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data-dir",
        required=True,
        help="WAREHOUSE/raw, or a folder with NAME.parquet per table",
    )
    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("takerate").setLevel(logging.INFO)
    return args.run(args) or 0
