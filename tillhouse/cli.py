"""The command line. A command whose data fails a check exits with status 1, for a scheduler to act on."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.identity import erasure
from tillhouse.operators.quality import CheckFailedError
from tillhouse.plans.daily import exports
from tillhouse.plans.daily.job import STEPS, TABLES, DailyRefresh
from tillhouse.plans.gold import bridge, checks, facts, star
from tillhouse.plans.raw import bootstrap, handover
from tillhouse.plans.retail import get_run_timestamp
from tillhouse.plans.silver import deletes, layer
from tillhouse.session import build_session, build_local_session
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.models import ModelRegistry
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import MissingTableError, Warehouse
from tillhouse.streaming import lines, orders, prices
from tillhouse.streaming.landing import Landing

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], bool]

STREAM_JOBS = {
    job.name: job
    for job in (
        orders.CurrentOrders,
        orders.StoreRevenue,
        orders.StuckOrders,
        lines.UniqueLineChanges,
        lines.ValidatedLines,
        lines.MatchedLines,
        prices.PriceHistory,
    )
}

FOLDER_HELP = {
    "warehouse": "the root folder of the warehouse",
    "landing": "the folder in which change files land, with one subfolder per table",
    "input": "the folder with the CSV files",
    "keys": "the Parquet files that list every order_id that the source still holds",
    "customers": "the Parquet files that list the customer_id of everyone to erase",
    "data": "the root folder of a warehouse, or a folder with an export of the change feeds",
}
MAX_DISPLAY_ROWS = 50


def load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a delivery of CSV files into the six raw tables, and explain a failure."""
    warehouse = Warehouse(spark, args.warehouse)
    delivery = Delivery(args.input)
    job = bootstrap.recreate_from_delivery if args.recreate else bootstrap.load_delivery
    return _report_load(
        warehouse,
        delivery,
        job(warehouse, delivery),
        args.report,
        multiline=not args.recreate,
    )


def load_to_gold(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a delivery of CSV files, hand it over to bronze and refresh every layer."""
    warehouse = Warehouse(spark, args.warehouse)
    delivery = Delivery(args.input)
    statuses, job = exports.load_to_gold(warehouse, delivery, args.date)
    loaded = _report_load(warehouse, delivery, statuses, args.report)
    _show(job.report())
    return loaded and not job.failed


def hand_over(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Land the raw rows that bronze lacks as changes, for a source without a change feed."""
    handover.ingest_raw_to_bronze(
        Warehouse(spark, args.warehouse), Landing(spark, args.landing), args.date
    )
    return True


def refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the daily job, from landed changes to gold."""
    job = DailyRefresh(
        Warehouse(spark, args.warehouse),
        Landing(spark, args.landing),
        args.date,
        load=args.load if args.lookback is None else layer.with_lookback(args.lookback),
        quarantine_bad_rows=args.quarantine,
        only=args.table or TABLES,
    )
    job.run(args.step or STEPS)
    _show(job.report())
    return not job.failed


def gold(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Bring the five histories and the fact up to the stored wide table."""
    star.advance(Warehouse(spark, args.warehouse), get_run_timestamp(args.date))
    return True


def summable(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild from silver the gold tables whose amounts add up: the line fact and the staff bridge."""
    warehouse = Warehouse(spark, args.warehouse)
    silver = layer.read(warehouse)
    facts.store_line_fact(warehouse, silver)
    bridge.store_bridge(warehouse, silver)
    return True


def check_gold(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the stored histories and the fact."""
    with staged(checks.gate(checks.read(Warehouse(spark, args.warehouse)))) as report:
        _show(report.orderBy("table_name", "check_name", "column_name"))
        return report.first().may_proceed


def sync_deletes(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Remove from silver the orders that the source no longer holds, with their lines."""
    warehouse = Warehouse(spark, args.warehouse)
    live_keys = spark.read.schema("order_id bigint").parquet(args.keys)
    return deletes.sync_hard_deletes(
        layer.table(warehouse, "orders"),
        layer.table(warehouse, "order_items"),
        live_keys,
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Erase customers' names, emails and phones from all tables, and list the old paths that still hold them."""
    customers = spark.read.schema("customer_id bigint").parquet(args.customers)
    for path in erasure.erase_pii_from_warehouse(
        Warehouse(spark, args.warehouse), customers
    ):
        print(path)
    log.warning(
        "the landing zone was left as it is; its files can be removed once every job has taken them"
    )
    return True


def stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job from its checkpoint."""
    job = STREAM_JOBS[args.job](Warehouse(spark, args.warehouse))
    job.start(
        Landing(spark, args.landing, args.files_per_batch), args.interval
    ).awaitTermination()
    return True


def query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query on the change feeds."""
    _show_or_write(catalog.queries()[args.name](spark, args.data), args.output)
    return True


def sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL in which {name} stands for the stored table of that name."""
    _show_or_write(
        ModelRegistry(Warehouse(spark, args.warehouse)).sql(args.statement), args.output
    )
    return True


def unused(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the folders of superseded writes, which can be removed once no reader is using them."""
    for table in Warehouse(spark, args.warehouse).tables().values():
        for folder in table.unused_folders():
            print(folder)
    return True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_local_session(args.local) if args.local else build_session()
    try:
        return 0 if args.command(spark, args) else 1
    except (CheckFailedError, MissingTableError) as error:
        log.error("%s", error)
        return 1


def _report_load(
    warehouse: Warehouse,
    delivery: Delivery,
    statuses: dict[str, str],
    report: str | None,
    multiline: bool = True,
) -> bool:
    for name, status in statuses.items():
        print(f"{name}: {status}")
    loaded = set(statuses.values()) == {bootstrap.LOADED}
    if report or not loaded:
        _show_or_write(
            bootstrap.diagnose_load_failures(warehouse, delivery, statuses, multiline),
            report,
        )
    return loaded


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_or_write(rows: DataFrame, output: str | None) -> None:
    if output is None:
        _show(rows)
    else:
        rows.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings that suit it",
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(command=command)
        for name in folders:
            options.add_argument(
                f"--{name}", required=True, metavar="PATH", help=FOLDER_HELP[name]
            )
        return options

    loading = add(load, "input", "warehouse")
    chained = add(load_to_gold, "input", "warehouse")
    for options in (loading, chained):
        options.add_argument(
            "--report",
            metavar="PATH",
            help="write all findings to this new folder, as Parquet",
        )
    loading.add_argument(
        "--recreate",
        action="store_true",
        help="empty all tables first, and skip the preflight",
    )

    handing = add(hand_over, "warehouse", "landing")
    daily = add(refresh, "warehouse", "landing")
    for options in (chained, handing, daily, add(gold, "warehouse")):
        options.add_argument(
            "--date",
            type=date.fromisoformat,
            required=True,
            help="the day of the run, yyyy-mm-dd",
        )
    daily.add_argument(
        "--step",
        action="append",
        choices=STEPS,
        help="run only this step; may be repeated",
    )
    daily.add_argument(
        "--table",
        action="append",
        choices=TABLES,
        metavar="NAME",
        help="build only this table",
    )
    daily.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad changes aside instead of stopping",
    )
    loads = daily.add_mutually_exclusive_group()
    choose_load = partial(
        loads.add_argument,
        dest="load",
        action="store_const",
        default=layer.ABOVE_WATERMARK,
    )
    choose_load(
        "--full-refresh",
        const=layer.FULL_REFRESH,
        help="rebuild silver from all of bronze",
    )
    choose_load(
        "--by-arrival",
        const=layer.BY_ARRIVAL,
        help="take all newly landed changes, however late",
    )
    loads.add_argument(
        "--lookback",
        type=int,
        metavar="DAYS",
        help="also take changes that are this late",
    )

    add(summable, "warehouse")
    add(check_gold, "warehouse")
    add(sync_deletes, "warehouse", "keys")
    add(erase, "warehouse", "customers")

    streaming = add(stream, "warehouse", "landing")
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--interval",
        help='poll this often, such as "1 minute", instead of stopping when caught up',
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the most files in one micro-batch",
    )

    named = add(query, "data")
    free = add(sql, "warehouse")
    named.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    named.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in catalog.queries().items()
    )
    free.add_argument("statement")
    for options in (named, free):
        options.add_argument(
            "--output",
            metavar="PATH",
            help="write all rows to this new folder, as Parquet",
        )

    add(unused, "warehouse")
    return parser
