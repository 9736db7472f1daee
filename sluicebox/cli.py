"""The command line: one subcommand per job that a scheduler or a person starts."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sluicebox.feeds import FEEDS, RECORD_FEEDS, QUALITY_CHECKED_FEEDS, SILVER_FEEDS
from sluicebox.governance.catalog import Catalog
from sluicebox.operators.frames import create_small_df
from sluicebox.plans.bronze import import_history, stream_feed
from sluicebox.plans.conform import conform
from sluicebox.plans.daily_run import STAGES, DailyRun, layer_row_counts
from sluicebox.plans.erasure import erase_deleted_customers
from sluicebox.plans.gold import build_order_fulfilment
from sluicebox.plans.intake import get_topic_routes, pull_enabled_endpoints
from sluicebox.plans.maintenance import (
    GOLD_MAINTENANCE_SPECS,
    maintain_tables,
    maintain_unclustered_tables,
)
from sluicebox.plans.silver import rebuild_silver, replay_quarantine
from sluicebox.quality import rules
from sluicebox.quality.quarantine import QUARANTINE_TABLE, inspect_quarantine
from sluicebox.quality.stored_tables import validate_stored_tables
from sluicebox.queries.export import Export
from sluicebox.queries.index import QUERIES
from sluicebox.session import build_session
from sluicebox.sources import settings
from sluicebox.sources.endpoints import pull_responses, build_requests
from sluicebox.sources.landing import RETENTION, EmptyLandingError
from sluicebox.sources.topics import read_kafka_stream, build_topic_routes
from sluicebox.sources.warehouse import MissingTableError, Warehouse
from sluicebox.streaming import alerts, changes, messages, payment_requests, sessions
from sluicebox.timing import utc_now

log = logging.getLogger("sluicebox")

STREAM_JOBS = (
    "payments",
    "sales",
    "gateways",
    "sessions",
    "payment-requests",
    "low-stock",
)

_PATH_ARG_HELP = {
    "warehouse": "root folder of the tables",
    "raw": "root folder of the raw zone",
    "export": "folder with one Parquet table per feed",
}
_USER_ERRORS = (
    AnalysisException,
    EmptyLandingError,
    FileNotFoundError,
    MissingTableError,
    rules.UnusableRuleError,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Load new raw files, rebuild silver and gold, and record the evidence."""
    warehouse = Warehouse(spark, args.warehouse)
    DailyRun(warehouse, args.raw, args.use_file_times, args.incremental).run(
        args.stages
    )
    return layer_row_counts(warehouse) if "gold" in args.stages else None


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an export's bronze rows into the warehouse, as history that daily runs add to."""
    warehouse = Warehouse(spark, args.warehouse)
    export = Export(spark, args.export)
    for name in SILVER_FEEDS:
        import_history(warehouse, name, export.bronze(name))


def source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Configure a topic, endpoint or file feed, and list all that are configured."""
    warehouse = Warehouse(spark, args.warehouse)
    new = settings.Source(args.name, args.type, args.address, args.folder or args.name)
    settings.upsert_sources(warehouse, [new])
    return warehouse.read(settings.CONFIGURATION_TABLE)


def switch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Switch sources off, or on again. They catch up with the next load after that."""
    states = dict.fromkeys(args.names, args.state == "on")
    settings.set_sources_enabled(Warehouse(spark, args.warehouse), states)


def pull(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the given REST endpoints, or a warehouse's configured ones, into the raw zone."""
    if args.endpoint:
        landed = pull_responses(
            build_requests(spark, dict(args.endpoint), args.name), args.raw
        )
    else:
        warehouse = Warehouse(spark, args.warehouse)
        names = (
            source.source_name for source in settings.get_configured_sources(warehouse)
        )
        rows = [(name, "", f"{name}_{args.name}.json") for name in names]
        pulls = create_small_df(
            spark, rows, "source_name string, resource string, file_name string"
        )
        landed = pull_enabled_endpoints(warehouse, pulls, args.raw)
    log.info("Landed %d responses", landed)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the new messages of the configured Kafka topics, or else the shop's, in the raw zone."""
    warehouse = Warehouse(spark, args.warehouse)
    types = {
        source.source_type for source in settings.get_configured_sources(warehouse)
    }
    if routes := (
        get_topic_routes(warehouse)
        if settings.CDC_SOURCE_TYPE in types
        else build_topic_routes()
    ):
        messages.land_topics(
            warehouse, read_kafka_stream(spark, args.brokers, routes), args.raw, routes
        )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a streaming job's tables up to date with the raw zone."""
    warehouse = Warehouse(spark, args.warehouse)

    def raw(name: str) -> DataFrame:
        return stream_feed(spark, args.raw, FEEDS[name])

    def parsed(name: str) -> DataFrame:
        return conform(raw(name), FEEDS[name])

    def seeded_rules() -> rules.RuleBook:
        rules.seed_default_rules(warehouse)
        return rules.load_active_rules(warehouse)

    match args.job:
        case "payments":
            changes.upsert_payments(warehouse, raw("payments"), seeded_rules())
        case "sales":
            changes.update_daily_sales(warehouse, raw("orders"), seeded_rules())
        case "gateways":
            alerts.watch_gateways(warehouse, parsed("payment_gateway_logs"))
        case "sessions":
            sessions.track_sessions(warehouse, parsed("clickstream_logs"))
        case "payment-requests":
            logs = parsed("app_events_logs"), parsed("payment_gateway_logs")
            payment_requests.update_request_outcomes(warehouse, *logs)
        case "low-stock":
            products, vendors = map(
                warehouse.read, ("gold.dim_product", "gold.dim_vendor")
            )
            events = parsed("app_events_logs")
            alerts.alert_low_stock(warehouse, events, products, vendors)


def load_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the rule table from a CSV file, and list the rules that cannot be applied."""
    warehouse = Warehouse(spark, args.warehouse)
    new = rules.read_rule_file(spark, args.file)
    if new.isEmpty():
        raise FileNotFoundError(f"{args.file} is missing or holds no rule")
    if args.mode != "overwrite" and warehouse.exists(rules.RULE_TABLE):
        new = rules.UPDATE_MODES[args.mode](warehouse.read(rules.RULE_TABLE), new)
    rules.store_rules(warehouse, new)
    tables = rules.get_rule_target_schemas(warehouse)
    return rules.check_rules(warehouse.read(rules.RULE_TABLE), tables).filter(
        "verdict <> 'ok'"
    )


def records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote the JSON and API feeds to silver, and rebuild the order fulfilment table."""
    warehouse = Warehouse(spark, args.warehouse)
    rebuild_silver(warehouse, RECORD_FEEDS)
    build_order_fulfilment(warehouse)


def screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen every stored table that a rule names as LAYER.TABLE."""
    outcomes = validate_stored_tables(Warehouse(spark, args.warehouse))
    if errors := [error for error in outcomes.values() if error]:
        raise rules.UnusableRuleError("; ".join(errors))


def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the customers deleted upstream, and count the superseded files that must be removed."""
    superseded = erase_deleted_customers(Warehouse(spark, args.warehouse))
    return create_small_df(
        spark, superseded.items(), "table_name string, files_to_remove bigint"
    )


def quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table's quarantined rows, newest first."""
    stored = Warehouse(spark, args.warehouse).read(QUARANTINE_TABLE)
    return inspect_quarantine(
        stored, FEEDS[args.table], first=None if args.output else args.rows
    )


def release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move the quarantined change events that pass today's rules into silver."""
    outcomes = replay_quarantine(Warehouse(spark, args.warehouse))
    return (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def maintain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact and cluster the facts, and list every table's files that are past retention."""
    warehouse = Warehouse(spark, args.warehouse)
    retention = timedelta(hours=args.retention_hours)
    maintain_unclustered_tables(
        warehouse, set(warehouse.tables()) - set(GOLD_MAINTENANCE_SPECS), retention
    )
    return maintain_tables(warehouse, GOLD_MAINTENANCE_SPECS, retention)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Point Spark's catalog at the present tables, so that SQL can query them by name."""
    Catalog(Warehouse(spark, args.warehouse), args.prefix).set_up()


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stored table."""
    return Warehouse(spark, args.warehouse).read(args.table)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on an export, or a report on a warehouse."""
    return QUERIES[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluicebox", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        sub = subcommands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=_PATH_ARG_HELP[folder])
        sub.add_argument(
            "--rows", type=int, default=50, help="rows of the result to print"
        )
        sub.add_argument("--output", help="new folder for the whole result, as Parquet")
        return sub

    sub = add(daily, "warehouse", "raw")
    sub.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    sub.add_argument(
        "--use-file-times", action="store_true", help="date rows by their files"
    )
    sub.add_argument(
        "--incremental", action="store_true", help="process only the new loads"
    )

    add(adopt, "warehouse", "export")

    sub = add(source, "warehouse")
    sub.add_argument("name")
    sub.add_argument("type", choices=settings.FORMAT_BY_SOURCE_TYPE)
    sub.add_argument("--address", help="its topic or URL")
    sub.add_argument(
        "--folder", help="its folder in the raw zone, if that is not its name"
    )

    sub = add(switch, "warehouse")
    sub.add_argument("state", choices=("on", "off"))
    sub.add_argument("names", nargs="+", metavar="SOURCE")

    sub = add(pull, "raw")
    either = sub.add_mutually_exclusive_group(required=True)
    either.add_argument("--endpoint", nargs=2, action="append", metavar=("FEED", "URL"))
    either.add_argument("--warehouse", help=_PATH_ARG_HELP["warehouse"])
    sub.add_argument(
        "--name", default=f"{utc_now():%Y%m%d}", help="a pull is made once per name"
    )

    add(land, "warehouse", "raw").add_argument(
        "--brokers", required=True, metavar="HOST:PORT"
    )

    add(stream, "warehouse", "raw").add_argument("job", choices=STREAM_JOBS)

    sub = add(load_rules, "warehouse")
    sub.add_argument("file")
    sub.add_argument(
        "--mode", choices=("overwrite", *rules.UPDATE_MODES), default="replace"
    )

    add(quarantine, "warehouse").add_argument(
        "table", choices=QUALITY_CHECKED_FEEDS + RECORD_FEEDS
    )
    for command in (release, records, screen, erase):
        add(command, "warehouse")
    sub = add(maintain, "warehouse")
    sub.add_argument(
        "--retention-hours", type=float, default=RETENTION / timedelta(hours=1)
    )
    add(publish, "warehouse").add_argument(
        "--prefix", default="", help="of the database names"
    )
    add(show, "warehouse").add_argument("table", metavar="LAYER.TABLE")

    sub = add(query)
    sub.add_argument("name", choices=QUERIES, metavar="NAME")
    sub.add_argument(
        "--data", required=True, help="folder of an export or of a warehouse"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {inspect.getdoc(function).splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A problem that its user can mend is one line and exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)
    return 0
